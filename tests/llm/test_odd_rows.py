"""Edge-case tests for every operator and pipeline stage.

Covers nulls, duplicates, long texts, conflicting column names and empty tables.
"""

from concurrent.futures import ThreadPoolExecutor
from itertools import product

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from telemill.llm import queries
from telemill.llm.corpus import deduplicate_by_id
from tests.llm.corpora import DOCUMENTS_SCHEMA, index_by_doc_id, generate_prose

LEAKED_TEXT = generate_prose("leak", 20)
LONG_TEXT = generate_prose("long", 100_000)
ROWS = [
    (1, generate_prose(1, 200), "en", "web"),
    (1, generate_prose(1, 200), "en", "web"),
    (2, None, "en", "web"),
    (3, "", None, None),
    (4, LONG_TEXT, None, "web"),
    (5, generate_prose(1, 200), "en", None),
    (6, "", "en", "web"),
    (6, f"{generate_prose(6, 50)} {LEAKED_TEXT}", "en", "web"),
    (None, generate_prose(7, 50), "en", "web"),
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row count words n_words key start score kept shard slot domain epoch votes".split()
)

# For each query: an output column and its expected values for documents 1 to 6.
WORD_COUNTS = [200, 0, 0, 100_000, 200, 70]
DUPLICATE_DOC_BYTES = len(generate_prose(1, 200).encode())
EXPECTED = {
    queries.perplexity_filter: ("n_words", WORD_COUNTS),
    queries.suffix_array_dedup: (
        "n_removed",
        [DUPLICATE_DOC_BYTES, 0, 0, 0, DUPLICATE_DOC_BYTES, 0],
    ),
    queries.benchmark_overlap: ("n_hit", [0, 0, 0, 0, 0, 20]),
    queries.simhash_near_dedup: ("component_id", [1, 2, 2, 4, 1, 6]),
    queries.quality_verdicts: ("kept", [True, False, False, True, True, True]),
    queries.toxicity_scores: ("score", [0] * 6),
    queries.chunk_dedup: ("n_removed", [0, 0, 0, 0, DUPLICATE_DOC_BYTES, 0]),
    queries.license_scan: ("n_words", WORD_COUNTS),
}
ALL_QUERIES = [
    *EXPECTED,
    queries.source_mix,
    queries.sharded_corpus,
    corpus_pipeline.run,
]

KEPT_BY_STAGE = {
    "quality_rules": [1, 4, 5, 6],
    "simhash_near_dedup": [1, 2, 4, 6],
    "benchmark_decontamination": [1, 2, 3, 4, 5],
    "source_mixing": [1, 4, 5, 6],
}


def write_tables(spark, output_dir, documents, labels, benchmark):
    docs = spark.createDataFrame(documents, DOCUMENTS_SCHEMA)
    tables = {
        "documents": docs.withColumns(
            {name: lit(name) for name in CONFLICTING_COLUMNS}
        ),
        "labels": spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame(benchmark, "item_id long, text string"),
    }
    for name, df in tables.items():
        df.coalesce(1).write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    labels = [(1, 1, 0), (1, 1, 0), (2, 1, 1), (4, 1, None), (5, None, 0), (None, 1, 1)]
    benchmark = [(1, LEAKED_TEXT), (1, LEAKED_TEXT), (2, None), (None, "")]
    return write_tables(spark, tmp_path_factory.mktemp("odd"), ROWS, labels, benchmark)


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("empty"), [], [], [])


@pytest.fixture(scope="module")
def results(spark, odd_dir, empty_dir):
    """Return query result futures keyed by (query, data directory).

    The queries run concurrently because each is too small to saturate Spark.
    """
    cases = [*product(EXPECTED, [odd_dir]), *product(ALL_QUERIES, [empty_dir])]
    with ThreadPoolExecutor(4) as pool:
        return {
            (query, data_dir): pool.submit(query, spark, data_dir)
            for query, data_dir in cases
        }


def test_deduplicate_by_id_keeps_row_with_max_text(spark, odd_dir):
    docs = queries.read_table(spark, odd_dir, "documents")
    deduplicated_df = deduplicate_by_id(docs)
    assert deduplicated_df.columns == docs.columns
    assert index_by_doc_id(deduplicated_df)[6].text.endswith(LEAKED_TEXT)


@pytest.mark.parametrize("query", EXPECTED)
def test_returns_one_expected_result_per_document(results, odd_dir, query):
    column, values = EXPECTED[query]
    rows = index_by_doc_id(results[query, odd_dir].result())
    assert {doc_id: row[column] for doc_id, row in rows.items()} == dict(
        enumerate(values, 1)
    )


@pytest.mark.parametrize("query", ALL_QUERIES)
def test_empty_input_returns_no_rows(results, empty_dir, query):
    assert results[query, empty_dir].result().collect() == []


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.PIPELINE_STAGES[:-1])
def test_filter_stage_returns_input_rows_unchanged(spark, odd_dir, name, stage):
    docs = queries.read_table(spark, odd_dir, "documents")
    filtered_df = stage(spark, docs, odd_dir)
    assert filtered_df.columns == docs.columns
    assert sorted(index_by_doc_id(filtered_df)) == KEPT_BY_STAGE[name]
    assert set(filtered_df.collect()) <= set(docs.collect())


def test_shard_stage_assigns_every_row_to_a_shard(spark, odd_dir):
    sharded_df = corpus_pipeline.shard(
        spark, queries.read_table(spark, odd_dir, "documents"), odd_dir
    )
    assert [row.shard in range(queries.SHARDS) for row in sharded_df.collect()] == [
        True
    ] * len(ROWS)


def test_pipeline_applies_all_stage_filters(spark, odd_dir):
    assert sorted(index_by_doc_id(corpus_pipeline.run(spark, odd_dir))) == [1, 4]
