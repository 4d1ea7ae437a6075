import zstandard
from pyarrow import fs

from plantwatch.llm.web_archive import digest, read_records, read_seek_table, write_bundles


def test_pages_come_back_and_equal_payloads_are_stored_once(spark, tmp_path):
    rows = [(5, "u", "same"), (3, "v", "same"), (9, None, "same"), (1, "w\r\nX: y", "é\r\n\r\nz"), (2, "x", ""), (4, None, None), (7, "y", "z" * 3_000_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = tmp_path.as_uri()
    index = write_bundles(pages, folder)
    found = {r["page_id"]: r for r in read_records(index, folder).collect()}
    firsts = {5: 3, 9: 3, 4: 2}
    for page_id, _, html in rows:
        payload = (html or "").encode()
        row = found[page_id]
        assert (row["payload_bytes"], row["payload_digest"], row["refers_to"]) == (len(payload), digest(payload), firsts.get(page_id))
        assert row["record_type"] == ("revisit" if page_id in firsts else "response")
    for name in {r["bundle"] for r in index.collect()}:
        with fs.LocalFileSystem().open_input_file(str(tmp_path / name)) as file:
            for start, packed, full in read_seek_table(file):
                file.seek(start)
                assert len(zstandard.ZstdDecompressor().decompress(file.read(packed))) == full
    assert read_records(write_bundles(pages.limit(0), folder), folder).count() == 0
