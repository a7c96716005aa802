"""Test that the page parsing UDF processes small Arrow batches, using synthetic pages."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from matside.queries import crawl
from matside.sources import pages
from tests.samples import BASE_TIMESTAMP, make_input_df, write_tables

TEAM_LINKS_HTML = (
    "<table><tr><td><a href='/team/1/lake/profile'>Lake</a></td></tr></table>"
)


def test_parser_udf_yields_large_batch_in_chunks(spark, monkeypatch):
    original_arrow_udf = F.arrow_udf
    captured_funcs = []
    monkeypatch.setattr(
        F,
        "arrow_udf",
        lambda return_type: lambda func: captured_funcs.append(func)
        or original_arrow_udf(func, return_type),
    )
    pages.parse_pages(make_input_df(spark, "site_pages", []))
    html_pages = [TEAM_LINKS_HTML + " " * 600_000] * 4 + [None]
    chunks = list(
        captured_funcs[0](iter([(pa.array(["rankings"] * 5), pa.array(html_pages))]))
    )
    assert [len(chunk) for chunk in chunks] == [2, 2, 1]
    assert [rows[0]["position"] for chunk in chunks for rows in chunk.to_pylist()] == [
        0,
        0,
        0,
        0,
        -1,
    ]


@pytest.mark.parametrize(
    "name",
    [
        "roster_matches",
        "crawl_coverage",
        "rejected_rows",
        "build_team_matches",
        "pages_to_features",
    ],
)
def test_crawl_jobs_limit_arrow_batch_size(spark, tmp_path, monkeypatch, name):
    page = {
        "url": "https://results.example/d1/rankings/dual",
        "fetched_at": BASE_TIMESTAMP,
        "html": TEAM_LINKS_HTML,
    }
    writer_cls = type(spark.range(0).write)
    original_parquet = writer_cls.parquet
    batch_limits = []

    def record_batch_limit(self, *args, **kwargs):
        if "find_rows" in self._df._jdf.queryExecution().analyzed().toString():
            batch_limits.append(
                spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
            )
        original_parquet(self, *args, **kwargs)

    monkeypatch.setattr(writer_cls, "parquet", record_batch_limit)
    getattr(crawl, name)(spark, write_tables(tmp_path, site_pages=[page])).collect()
    assert set(batch_limits) == {str(2**20)}
