"""Test the storage format of the large outcome model tables."""

from urllib.parse import urlsplit

import pyarrow.parquet as pq

from matside.plans import prediction
from tests.samples import make_input_df, make_match, with_seq


def test_examples_and_contributions_use_zstd_compression(spark, tmp_path, monkeypatch):
    original_fit = prediction.outcome.fit
    training_files = []
    monkeypatch.setattr(
        prediction.outcome,
        "fit",
        lambda df: training_files.extend(df.inputFiles()) or original_fit(df),
    )
    raw_df = make_input_df(
        spark,
        "raw_matches",
        with_seq([make_match(season=2023), make_match(season=2024)]),
    )
    prediction.explain_outcome_model(raw_df, str(tmp_path))
    for paths in (
        [urlsplit(uri).path for uri in training_files],
        tmp_path.glob("by_bout/*.parquet"),
    ):
        nonempty_footers = (
            footer for footer in map(pq.read_metadata, paths) if footer.num_rows
        )
        assert {
            footer.row_group(0).column(0).compression for footer in nonempty_footers
        } == {"ZSTD"}
