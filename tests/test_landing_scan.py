"""Tests for full landing directory scans, which list and read files on the executors."""

from closebell.sources.landing import land_payloads, payload_scan
from closebell.tables import PAYLOADS
from tests.builders import make_df, jan, response, collect_sorted


def test_full_scan_matches_spark_reader_without_driver_side_listing(spark, tmp_path):
    rows = [
        response(jan(day), 1, "é\r\n", se) for day in (2, 3) for se in ("A", "b/+ %")
    ]
    land_payloads(make_df(spark, PAYLOADS, rows), str(tmp_path))
    # Synthetic extra files; only the last one counts as a response.
    extra_files = {
        "_draft.xml": "x",
        ".hidden.xml": "x",
        "note.txt": "x",
        "nil.xml": "",
        "b.xml": "x",
    }
    partition_dir = tmp_path / "se=A" / "quote_date=20240102" / "fetch_ms=2"
    partition_dir.mkdir()
    for name, text in extra_files.items():
        (partition_dir / name).write_text(text)
        (tmp_path / name).write_text(text)
    full_scan_df = payload_scan(spark, str(tmp_path))
    assert full_scan_df.inputFiles() == []
    assert collect_sorted(full_scan_df) == collect_sorted(
        make_df(spark, PAYLOADS, [*rows, response(jan(2), 2, "x", "A")])
    )
    assert collect_sorted(full_scan_df) == collect_sorted(
        payload_scan(spark, str(tmp_path), days=[jan(2), jan(3)])
    )


def test_empty_landing_directory_returns_no_responses(spark, tmp_path):
    assert collect_sorted(payload_scan(spark, str(tmp_path))) == []
