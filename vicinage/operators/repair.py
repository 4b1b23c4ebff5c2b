"""Repair CSV records that were split across lines or truncated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_join,
    array_repeat,
    array_size,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    get,
    lit,
    min_by,
    nvl2,
    octet_length,
    raise_error,
    size,
    sort_array,
    struct,
    substring_index,
    try_element_at,
    when,
)

from vicinage.functions.text import (
    FIELD_PATTERN,
    QUOTED_TEXT_PATTERN,
    split_quoted_fields,
)
from vicinage.operators.cleaning import RecordSpec, with_columns_no_pushdown
from vicinage.operators.joins import as_of_join, null_safe_join
from vicinage.sources.folders import materialize

# The first two patterns parse a line as a record start, the next two as a quoted field continuation.
ENDS_IN_QUOTES = rf'\A(?:{FIELD_PATTERN},)*+"{QUOTED_TEXT_PATTERN}\z'
MULTIPLE_FIELDS = rf"\A(?:{FIELD_PATTERN},)++{FIELD_PATTERN}\z"
STAYS_IN_QUOTES = (
    rf'\A{QUOTED_TEXT_PATTERN}(?:",(?:{FIELD_PATTERN},)*+"{QUOTED_TEXT_PATTERN})?\z'
)
CLOSES_QUOTES = rf'\A{QUOTED_TEXT_PATTERN}"(?:,{FIELD_PATTERN})*+\z'
LINES_PER_CHUNK = 1 << 16
MAX_VALUE_BYTES = 2**31 - 16


def repair_records(lines_df: DataFrame, spec: RecordSpec, n_fields: int) -> DataFrame:
    """Assemble ``line_id, file_name, line_text`` into records, adding ``n_lines`` and ``repair``.

    Each line belongs to exactly one output row, which takes the id of its first line. A record's
    first field is its key. ``repair`` is one of:

    - ``intact``: has all fields; unchanged.
    - ``rejoined``: a quoted field spanned multiple lines, which were merged.
    - ``restored``: truncated, and replaced by a complete record that starts with the same text.
    - ``salvaged``: truncated and padded, with all fields of ``spec`` present.
    - ``cut_off``: truncated and padded, with some fields of ``spec`` missing.
    - ``stray``: a header, a blank line, or other text that is not a CSV record; unchanged.

    A line with an unclosed quote is merged with the lines up to the closing quote, unless a new
    record starts first: a line that is invalid inside quotes, or has all fields and a label.
    """
    text = col("line_text")
    has_all_fields = text.rlike(rf"\A(?:{FIELD_PATTERN},){{{n_fields - 1}}}")
    label_prefix = rf'\A(?:{FIELD_PATTERN},){{{spec.label.position}}}"?'
    has_label = text.rlike(rf'{label_prefix}\s*+[-+.\d]++\s*+"?(,|\z)')
    is_record = has_all_fields & (has_label | text.rlike(ENDS_IN_QUOTES))
    is_header = text.rlike(rf'{label_prefix}\Q{spec.label.name}\E"?(,|\z)')
    line_kind = (
        when(is_header | text.rlike(r"\A,*+\z"), "stray")
        .when(
            text.rlike(MULTIPLE_FIELDS),
            when(has_all_fields, "intact").otherwise("short"),
        )
        .when(text.rlike(ENDS_IN_QUOTES), "open")
        .otherwise("stray")
    )
    line_role = (
        when(is_record, "starts")
        .when(text.rlike(CLOSES_QUOTES), "closes")
        .when(text.rlike(STAYS_IN_QUOTES), "continues")
        .otherwise("starts")
    )
    lines_df = with_columns_no_pushdown(
        lines_df.select("line_id", "file_name", text),
        {"kind": line_kind, "role": line_role},
    )
    is_valid = (col("kind") == "intact") & (col("role") == "starts")
    classified_df = materialize(lines_df.withColumn("line_text", when(~is_valid, text)))
    merged_df = materialize(
        _merge_multiline_records(
            classified_df, materialize(classified_df.filter(~is_valid))
        )
    )

    valid_df = lines_df.filter(is_valid).drop("role").withColumn("n_lines", lit(1))
    is_truncated = col("kind").isin("open", "short")
    intact_df = valid_df.unionByName(merged_df.filter("kind = 'intact'"))
    repaired_df = _repair_truncated_records(
        merged_df.filter(is_truncated), intact_df, spec, n_fields
    )
    records_df = valid_df.unionByName(merged_df.filter(~is_truncated)).unionByName(
        repaired_df
    )
    return records_df.select(
        "line_id", "file_name", text, "n_lines", col("kind").alias("repair")
    )


def _merge_multiline_records(
    classified_df: DataFrame, candidates_df: DataFrame
) -> DataFrame:
    """Return the candidate lines, merging each unclosed quote with the lines that complete it."""
    text = col("line_text")
    line_role = col("role")
    # The preceding record boundary (a start or close) determines whether a line is a continuation.
    next_line_id = (col("line_id") + 1).alias("line_id")
    opens_quote = ((line_role == "starts") & (col("kind") == "open")).alias("opens")
    boundaries_df = classified_df.filter(line_role != "continues").select(
        "file_name", next_line_id, opens_quote
    )
    fragments_df = candidates_df.filter(line_role != "starts")
    continuations_df = materialize(
        as_of_join(
            fragments_df, boundaries_df, ["file_name"], "line_id", LINES_PER_CHUNK
        )
        .filter("latest.opens")
        .withColumn("head_id", col("latest.line_id") - 1)
    )
    size_error = raise_error(
        concat(lit("no value can hold the record at line "), "head_id")
    )
    size_check = when(F.sum(octet_length(text) + 1) < MAX_VALUE_BYTES, True).otherwise(
        size_error
    )
    is_joinable = when(bool_or(line_role == "closes"), size_check).alias("joinable")
    heads_df = continuations_df.groupBy("head_id").agg(is_joinable).filter("joinable")
    matched_df = null_safe_join(continuations_df, heads_df, ["head_id"], "left_semi")
    sorted_lines = sort_array(collect_list(struct("line_id", "line_text")))["line_text"]
    tails_df = matched_df.groupBy("head_id").agg(sorted_lines).toDF("line_id", "tail")
    merged_columns = {
        "line_text": concat_ws("\n", text, "tail"),
        "n_lines": 1 + coalesce(array_size("tail"), lit(0)),
        "kind": nvl2("tail", lit("rejoined"), "kind"),
    }
    remaining_df = candidates_df.join(
        matched_df.select("line_id"), "line_id", "left_anti"
    )
    return (
        remaining_df.join(tails_df, "line_id", "left")
        .withColumns(merged_columns)
        .drop("tail", "role")
    )


def _repair_truncated_records(
    truncated_df: DataFrame, intact_df: DataFrame, spec: RecordSpec, n_fields: int
) -> DataFrame:
    """Restore truncated records from an intact duplicate, or keep the reliable fields and pad."""
    text = col("line_text")
    record_key = substring_index("line_text", ",", 1)
    truncated_df = truncated_df.withColumns(
        {"subject": record_key, "fields": split_quoted_fields(text)}
    )
    keys_df = truncated_df.select("subject").distinct()
    lookup_df = (
        null_safe_join(
            intact_df.withColumn("subject", record_key),
            keys_df,
            ["subject"],
            "left_semi",
        )
        .groupBy("subject")
        .agg(min_by(text, "line_id").alias("copy"))
    )
    has_spec_fields = size("fields") > max(field.position for field in spec.fields)
    # Keep a truncated quoted field if it comes after all the fields in the spec.
    closed_fields = split_quoted_fields(concat(text, lit('"')))
    fields_if_quoted = when(has_spec_fields, closed_fields).otherwise(col("fields"))
    fields_if_unquoted = array_append(
        F.slice("fields", 1, size("fields") - 1), _recover_last_field(spec)
    )
    fields = when(col("kind") == "open", fields_if_quoted).otherwise(
        array_compact(fields_if_unquoted)
    )
    padding = array_repeat(lit(""), n_fields - size("fields"))
    is_restorable = col("copy").startswith(text)
    repaired_columns = {
        "line_text": when(is_restorable, col("copy")).otherwise(
            array_join(concat("fields", padding), ",")
        ),
        "kind": when(is_restorable, "restored")
        .when(has_spec_fields, "salvaged")
        .otherwise("cut_off"),
    }
    joined_df = null_safe_join(truncated_df, lookup_df, ["subject"], "left")
    return (
        joined_df.withColumn("fields", fields)
        .withColumns(repaired_columns)
        .select(intact_df.columns)
    )


def _recover_last_field(spec: RecordSpec) -> Column:
    """Return the full value of a line's truncated last field, or null if it is ambiguous.

    ``12`` could be a truncated ``120000``, so it is dropped. A prefix such as ``auto`` that
    matches exactly one category is expanded to that category.
    """
    prefix = try_element_at("fields", lit(-1))
    position = size("fields") - 1
    recovered = lit(None).cast("string")
    for field in spec.categories:
        categories = lit(list(field.codes)).cast("array<string>")
        matches = F.filter(categories, lambda category: category.startswith(prefix))
        has_unique_match = (
            (position == field.position) & (prefix != "") & (size(matches) == 1)
        )
        recovered = when(has_unique_match, get(matches, 0)).otherwise(recovered)
    return recovered
