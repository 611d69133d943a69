"""Test the queries against their reference SQL, and the pipeline against synthetic documents for each stage."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from pressbox.llm import queries
from pressbox.statements import get_job_sql
from tests.llm.support import EDGE_CASE_ROWS, generate_text, token_ids
from tests.support import assert_tables_equal, to_sorted_tuples

TABLES = ("documents", "benchmark", "pages")


@pytest.fixture(scope="module")
def tables(landings, tmp_path_factory):
    """Write the sample tables with the second half of the pages duplicating the first and some texts set to null."""
    output_dir = tmp_path_factory.mktemp("corpus")
    projections = {
        "documents": "* REPLACE (if(doc_id % 50 = 7, NULL, text) AS text)",
        "benchmark": "* REPLACE (if(item_id % 20 = 3, text[:12], text) AS text)",
        "pages": "* REPLACE (if(page_id % 50 = 7, NULL, min(html) OVER (PARTITION BY page_id % 125)) AS html)",
    }
    for name in TABLES:
        relation = duckdb.sql(
            f"SELECT {projections[name]} FROM '{landings['sf0.01']}/{name}.parquet'"
        )
        pq.write_table(pa.table(relation), output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.mark.parametrize(
    "query", [queries.exact_copies, queries.benchmark_overlap, queries.archived_pages]
)
def test_query_matches_reference_sql(spark, tables, query):
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{tables}/{name}.parquet'"
            )
        assert_tables_equal(
            query(spark, tables), pa.table(connection.sql(get_job_sql(query)))
        )


@pytest.mark.parametrize("empty", [False, True])
def test_pipeline_drops_low_quality_duplicate_and_contaminated_documents(
    spark, corpus, tmp_path, empty
):
    clean_rows = [
        (100 + i, generate_text(i, 3000 if i == 1 else 120)) for i in range(40)
    ]
    question = generate_text("question", 12)
    # Synthetic rows: low-quality text, an exact duplicate, a near duplicate and benchmark contamination.
    bad_rows = [(200 + i, generate_text(i, 90).replace(" ", "*** ")) for i in range(5)]
    bad_rows += [
        (210, clean_rows[0][1].replace(" ", "  ")),
        (211, clean_rows[1][1] + " more"),
    ]
    bad_rows.append((212, f"{generate_text(212, 99)} {question}"))
    rows = (
        []
        if empty
        else [*(row for row in EDGE_CASE_ROWS if row[0] != -7), *clean_rows, *bad_rows]
    )
    corpus(rows).write.parquet(f"{tmp_path}/documents.parquet")
    corpus([(1, question)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )

    token_counts_df = (
        corpus_pipeline.run(spark, str(tmp_path)).groupBy("doc_id").sum("length")
    )
    retained_edge_cases = {
        (doc_id, text)
        for doc_id, text in rows
        if doc_id in (4, 5, 6, 2**62) or text == generate_text("unnamed", 60)
    }
    expected = {}
    for doc_id, text in retained_edge_cases.union(set(clean_rows) & set(rows)):
        expected[doc_id] = expected.get(doc_id, 0) + len(token_ids(text))
    assert dict(to_sorted_tuples(token_counts_df)) == expected
