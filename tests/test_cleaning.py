"""Test cleaning, scaling and record repair on inputs small enough to verify by hand."""

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows
from vicinage.functions.text import parse_finite_decimal
from vicinage.operators.cleaning import (
    Field,
    RecordSpec,
    validate_lines,
    clean_records,
    split_valid_and_rejected,
)
from vicinage.operators.repair import repair_records
from vicinage.operators.scaling import as_ranges, fit_ranges, minmax_scale
from vicinage.plans import ingest, inputs
from vicinage.plans.inputs import CrawlDataset
from vicinage.sources.small import create_local_table
from vicinage.sources.stored import load
from vicinage.streaming import listings
from vicinage.vehicles import VEHICLE

# Synthetic listings, most deliberately invalid, mapped to their expected validation outcome.
LINES = {
    "id,a,b,c,d,price,year,e,f,condition,cylinders,fuel,odometer,title,transmission": "price",
    "1,,,,,5000,2000,,,fair,4 cylinders,gas,200000,rebuilt,manual": "kept",
    "2,,,,,20900,2010,,,good,6 cylinders,gas,100000,clean,automatic": "kept",
    "3,,,,,65000,2020,,,new,8 cylinders,diesel,0,clean,automatic,extra": "kept",
    "4,,,,,1000,1990,,,good,6 cylinders,gas,400000,clean,automatic": "outlier",
    "5,,,,,200000,2015,,,good,6 cylinders,gas,50000,clean,automatic": "outlier",
    "6,,,,,9000,,,,good,6 cylinders,gas,50000,clean,automatic": "model_year",
    "7,,,,,9000,2015,,,Good,6 cylinders,gas,50000,clean,automatic": "vehicle_condition",
    "8,,,,,9000,2015,,,good,6 cylinders,electric,50000,clean,automatic": "fuel",
    '9,,,,,9000,2015,,"a, b",good,6 cylinders,gas,50000,clean,automatic': "odometer",
    "10,,,,,9000,2015,,,good,6 cylinders,gas,50000,clean": "short",
    "11,,,,,9000,2015,,,good,6 cylinders,gas,NaN,clean,automatic": "odometer",
    "12,,,,,2000000,2015,,,good,6 cylinders,gas,50000,clean,automatic": "outlier",
}
APARTMENT_SPEC = RecordSpec(
    label=Field("rent", 1),
    features=(
        Field("area", 2),
        Field.ordinal("heating", 3, "gas", "geothermal", "oil"),
    ),
    floor=0,
    ceiling=5000,
)


@pytest.fixture
def text_file(tmp_path):
    (tmp_path / "vehicles.csv").write_text("\n".join(LINES))
    return str(tmp_path / "vehicles.csv")


def test_parses_only_plain_finite_decimals(spark):
    valid = {
        "2014.0": 2014,
        " 85\t\n": 85,
        "1.25e4": 12500,
        "+.5": 0.5,
        "-5.": -5,
        "1e-999": 0,
    }
    invalid = [
        "",
        ".",
        "e5",
        "1e",
        "1e999",
        "NaN",
        "inf",
        "1d",
        "0x1p3",
        "1_0",
        "１",
        "1 2",
        "\xa01",
    ]
    invalid += ["1\0", "9" * 10**5 + "x", None]
    expected = [*valid.items(), *((text, None) for text in invalid)]
    df = create_local_table(spark, [[text] for text, _ in expected], "text string")
    assert df.select("text", parse_finite_decimal("text")).collect() == expected


def test_reports_first_validation_failure_per_line(spark):
    lines = create_local_table(spark, [[line] for line in LINES], "line_text string")
    assert (
        dict(validate_lines(lines, VEHICLE).select("line_text", "outcome").collect())
        == LINES
    )
    valid_with_quoting = (
        validate_lines(lines, VEHICLE, quoted=True).filter("outcome = 'kept'").collect()
    )
    assert [row.line_text[0] for row in valid_with_quoting] == ["1", "2", "3", "9"]


def test_lines_are_kept_or_quarantined_and_rerun_overwrites_outputs(
    spark, text_file, tmp_path
):
    for _ in range(2):
        clean_df = ingest.clean_records(spark, text_file, output=str(tmp_path / "out"))
    assert sorted(clean_df.collect())[0] == (2, 5000, 2000, 4, 0, 0, 200000, 1, 1)
    assert clean_df.count() == 3
    quarantine_df = load(spark, str(tmp_path / "out/quarantine")).select(
        "line_text", "reason"
    )
    assert_same_rows(
        quarantine_df.collect(), [item for item in LINES.items() if item[1] != "kept"]
    )


def test_scaling_is_fitted_on_valid_lines(spark, text_file):
    assert sorted(CrawlDataset(spark, text_file).points().collect()) == [
        (2, 5000, 0, [0, 0.8, 0, 0, 1, 0.5, 1]),
        (3, 20900, 1, [0.5, 0.6, 0.5, 0, 0.5, 0, 0]),
        (4, 65000, 3, [1, 0, 1, 1, 0, 0, 0]),
    ]


def test_compat_mode_includes_rejected_lines_in_scaling_and_bands(spark, text_file):
    points = sorted(CrawlDataset(spark, text_file, compat=True).points().collect())
    assert [(row.band, row.features[0], row.features[4]) for row in points] == [
        (0, 1 / 3, 0.5),
        (0, 2 / 3, 0.25),
        (0, 1, 0),
    ]


def test_operators_support_custom_spec_and_scale_constant_feature_to_zero(spark):
    rows = [
        ("900", "50", "oil"),
        ("700", "5e1", "geothermal"),
        ("0", "6", "gas"),
        ("1", "2", None),
    ]
    apartments = create_local_table(
        spark, rows, "rent string, area string, heating string"
    )
    records = clean_records(apartments, APARTMENT_SPEC)
    ranges = as_ranges(fit_ranges(records, ["area"]).collect())
    assert ranges == {"area": (50, 50)}
    scaled_df = minmax_scale(records, APARTMENT_SPEC, ranges).select("rent", "features")
    assert scaled_df.collect() == [(900, [0, 1]), (700, [0, 0.5])]


def run_repair(spark, texts, ids=None, files=None):
    rows = zip(ids or range(len(texts)), files or "f" * len(texts), texts)
    lines = create_local_table(
        spark, rows, "line_id bigint, file_name string, line_text string"
    )
    repaired = (
        repair_records(lines.repartition(3), APARTMENT_SPEC, 5)
        .orderBy("line_id")
        .collect()
    )
    assert sum(row.n_lines for row in repaired) == len(texts)
    return [(row.repair, row.line_text) for row in repaired]


def test_repair_rejoins_multiline_records_and_preserves_other_lines(spark):
    # Synthetic records deliberately split across lines. Ids have large gaps, as real ids may.
    fragments = [
        '1000001,900,50,gas,"Bright,',
        "",
        '12,500 for the ""lift""',
        'and quiet."',
    ]
    texts = [
        "id,rent,area,heating,text",
        *fragments,
        'junk"',
        '1000002,800,40,oil,"One, ""line"""',
    ]
    assert run_repair(spark, texts, ids=[1, 2, 3, 10**6, 10**9, 10**9 + 1, 10**10]) == [
        ("stray", texts[0]),
        ("rejoined", "\n".join(fragments)),
        ("stray", texts[-2]),
        ("intact", texts[-1]),
    ]


def test_repair_does_not_cross_file_boundaries(spark):
    texts = ['1000001,900,50,gas,"Bright', "and", 'quiet"']
    expected = [("salvaged", texts[0] + '"'), ("stray", texts[1]), ("stray", texts[2])]
    assert run_repair(spark, texts, files="aab") == expected


def test_repair_detects_records_by_quotes_and_fields_regardless_of_id_or_size(spark):
    # Synthetic records deliberately split across lines.
    records = [
        ["7,900,50,gas,Whole"],
        ['8,900,50,gas,"', "with a lift, a yard, a cellar, a porch, and more", '"'],
        ['"flat-a",900,50,gas,"Bright', 'and quiet,"'],
        ['b,900,"5', '0",gas,"Twice', 'torn"'],
        ['c,900,50,gas,"Long', *["x" * (1 << 20)] * 17, 'indeed"'],
        ["d,call,50,gas,No label"],
    ]
    actual = run_repair(spark, [line for record in records for line in record])
    assert [status for status, _ in actual] == ["intact", *["rejoined"] * 4, "intact"]
    assert all(text == "\n".join(record) for (_, text), record in zip(actual, records))


def test_truncated_records_keep_only_unambiguous_fields(spark):
    # Synthetic records deliberately truncated at different positions.
    outcomes = {
        "1000001,900,50,gas,Bright": ("intact", "1000001,900,50,gas,Bright"),
        "1000001,90": ("restored", "1000001,900,50,gas,Bright"),
        "1000001,800,5": ("cut_off", "1000001,800,,,"),
        "1000002,900,50,geo": ("salvaged", "1000002,900,50,geothermal,"),
        "1000003,900,50,oil": ("salvaged", "1000003,900,50,oil,"),
        "1000004,900,50,g": ("cut_off", "1000004,900,50,,"),
        '1000005,900,"5': ("cut_off", "1000005,900,,,"),
        '1000006,900,"5"0,oil,Dark': ("stray", '1000006,900,"5"0,oil,Dark'),
    }
    assert run_repair(spark, list(outcomes)) == list(outcomes.values())


def test_repair_accounts_for_all_sample_lines_and_recovers_records(spark, folders):
    lines = spark.read.parquet(f"{folders['sample']}/listing_lines.parquet")
    records = ingest.repair_broken_records(spark, folders["sample"]).checkpoint()
    assert records.agg(F.sum("n_lines")).first()[0] == lines.count()
    assert records.filter("repair = 'rejoined'").count() > 0
    assert records.filter("repair = 'stray' AND contains(line_text, '\"')").count() == 0
    validated_dfs = (validate_lines(df, VEHICLE) for df in (lines, records))
    before, after = (split_valid_and_rejected(df, VEHICLE)[0] for df in validated_dfs)
    assert set(before.select("line_id").collect()) <= set(
        after.select("line_id").collect()
    )


@pytest.mark.parametrize(
    ("job", "module", "reader"),
    [
        (ingest.clean_records, inputs, "read_table"),
        (listings.stream_clean_records, listings, "stream_table"),
    ],
)
def test_cleaning_reads_each_line_once(
    spark, folders, tmp_path, monkeypatch, job, module, reader
):
    rows_read = spark.sparkContext.accumulator(0)
    original_reader = getattr(module, reader)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def read_and_count(spark, folder, name, *args, **kwargs):
        df = original_reader(spark, folder, name, *args, **kwargs)
        return df.mapInArrow(count_rows, df.schema) if name == "listing_lines" else df

    monkeypatch.setattr(module, reader, read_and_count)
    clean_df = job(spark, folders["small_sample"], output=str(tmp_path))
    lines = spark.read.parquet(f"{folders['small_sample']}/listing_lines.parquet")
    assert rows_read.value == lines.count()
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine/*").drop("reason")
    assert_same_rows(
        quarantine_df.collect(), lines.join(clean_df, "line_id", "left_anti").collect()
    )
