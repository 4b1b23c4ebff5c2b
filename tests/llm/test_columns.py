import pytest
from pyspark.sql.functions import create_map, lit

from tests.llm.corpus import documents, prose, with_conflicting_columns
from vicinage.llm.bpe import round_trip
from vicinage.llm.compression import assess_quality
from vicinage.llm.language import identify_languages, train_language_model
from vicinage.llm.mixing import mix_sources
from vicinage.llm.suffix_dedup import remove_duplicate_substrings
from vicinage.llm.url_filter import (
    LISTED_RULES_SCHEMA,
    MINED_RULES_SCHEMA,
    classify_urls,
)
from vicinage.llm.vocabulary import load_vocabulary
from vicinage.sources.small import create_local_table

NAMES = """_measures _Language _bpe _KEY _plan _doc _variant _kept _decision value_hash
    joined_value dotted.name""".split()


def classify_without_rules(pages):
    listed_rules, mined_rules = (
        create_local_table(pages.sparkSession, [], s)
        for s in (LISTED_RULES_SCHEMA, MINED_RULES_SCHEMA)
    )
    return classify_urls(pages, listed_rules, mined_rules)


OPERATORS = {
    "quality": lambda docs: assess_quality(docs=docs, level=1),
    "language": lambda docs: identify_languages(docs, train_language_model(docs)),
    "encoding": lambda docs: round_trip(docs, load_vocabulary()),
    "mixing": mix_sources,
    "repeats": remove_duplicate_substrings,
    "urls": classify_without_rules,
}


@pytest.mark.parametrize("operator", OPERATORS)
def test_preserves_input_columns_that_collide_with_internal_names(spark, operator):
    docs = with_conflicting_columns(
        documents(spark, [prose(40, 1)], parts=1), "lang", "source", "url", *NAMES
    )
    docs = docs.withColumn("tags", create_map(lit("kind"), lit("prose")))
    (input_row,), (output_row,) = docs.collect(), OPERATORS[operator](docs).collect()
    assert input_row.asDict().items() <= output_row.asDict().items()
