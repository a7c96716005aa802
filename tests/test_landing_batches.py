"""Test that Python workers land files in small batches. The file contents are synthetic."""

from matside.queries import exchange
from matside.sources.landing import land_files
from tests.samples import BASE_TIMESTAMP, make_input_df, write_tables


def test_arrow_batches_are_limited_to_about_one_megabyte(spark, tmp_path, monkeypatch):
    exports = [
        {
            "file_path": f"{i}.csv",
            "written_at": BASE_TIMESTAMP,
            "content": "x" * 600_000,
        }
        for i in range(8)
    ]
    files_df = make_input_df(spark, "result_files", exports).coalesce(1)
    max_files_per_batch = 2
    original_map_in_arrow = type(files_df).mapInArrow

    def check_batch_sizes(batches):
        for batch in batches:
            if batch.num_rows > max_files_per_batch:
                raise MemoryError(f"{batch.num_rows} files at once")
            yield batch

    def map_with_size_check(df, write_fn, schema):
        return original_map_in_arrow(
            df, lambda batches: write_fn(check_batch_sizes(batches)), schema
        )

    monkeypatch.setattr(type(files_df), "mapInArrow", map_with_size_check)
    land_files(files_df, str(tmp_path))
    assert [path.stat().st_size for path in tmp_path.rglob("*.csv")] == [600_001] * 8


def test_union_lands_files_before_concurrent_steps(spark, tmp_path, monkeypatch):
    original_land = exchange.land_files
    original_run = exchange.run_together
    calls = []
    monkeypatch.setattr(
        exchange,
        "land_files",
        lambda *args: calls.append("land") or original_land(*args),
    )
    monkeypatch.setattr(
        exchange,
        "run_together",
        lambda *args: calls.append("together") or original_run(*args),
    )
    exchange.union_matches(spark, write_tables(tmp_path))
    assert calls == ["land", "together"]
