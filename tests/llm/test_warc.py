import base64
import hashlib

from lakesmith.llm.warc import PIECE_BYTES, read_warc, write_warc


def test_archives_give_back_every_payload(spark):
    long = "é line\r\n\r\nWARC/1.1\r\n" * 150_000  # over two pieces, with text that looks like a header
    rows = [(1, "http://a/ b\nc", "<p>x</p>"), (5, "http://b", "<p>x</p>"), (3, None, "<p>x</p>"), (4, "u", None), (2, "u", ""),
            (6, "http://c", long), (None, "http://d", "<p>x</p>"), (7, "u", "\r\n"), (5, "http://b", "<p>x</p>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "'clash' piece")
    got = read_warc(write_warc(pages)).collect()
    sha = lambda t: base64.b32encode(hashlib.sha1(t.encode()).digest()).decode()
    last = {(r.page_id, r.record_type): r for r in got if r.last}
    assert len([r for r in got if r.last]) == len(rows)
    for page, payload, refers in ((1, "<p>x</p>", 5), (3, "<p>x</p>", 5), (2, "", 4)):
        r = last[page, "revisit"]
        assert (r.refers_to, r.header_digest, r.bytes_so_far) == (refers, sha(payload), 0)
    for page, payload in ((5, "<p>x</p>"), (None, "<p>x</p>"), (4, ""), (6, long), (7, "\r\n")):
        r = last[page, "response"]
        assert (r.bytes_so_far, r.digest_so_far, r.header_digest, r.refers_to) == (
            len(payload.encode()), sha(payload), sha(payload), None)
        if page != 5:
            pieces = sorted((x.piece, bytes(x.data)) for x in got if x.page_id == page)
            assert b"".join(d for _, d in pieces) == payload.encode() and max(len(d) for _, d in pieces) <= PIECE_BYTES
    assert read_warc(write_warc(pages.limit(0))).count() == 0
