"""Web archives: exact round trips of made-up pages, and archives that are damaged on purpose."""

import hashlib
import os
import struct

import zstandard

from ledgerlake.llm import warc
from ledgerlake.llm.warc import frames, read_archives, write_archives

LARGE = "é" * 600


def archive_files(path):
    return sorted(os.path.join(path, f) for f in os.listdir(path) if f.startswith("part-"))


def made_up_pages():
    pages = [(i, f"https://a.test/{i}", f"<p>{i} {'word ' * (i % 400)}</p>") for i in range(300)]
    pages += [(1000 + i, "https://b.test/\r\nX: 1", LARGE) for i in range(40)]
    pages += [(2000, None, None), (2001, "u", ""), (2002, "u", "small"), (2003, "u", "small"), (None, "u", LARGE), (3000, "v", "\r\n\r\n" * 500_000), (1039, "w", LARGE)]
    return pages


def test_round_trip(spark, scratch, monkeypatch):
    monkeypatch.setattr(warc, "RECORDS_PER_ARCHIVE", 50)
    rows = made_up_pages()
    pages = spark.createDataFrame([(*r, b"x") for r in rows], "page_id long, url string, html string, Payload binary").repartition(3)
    for name, most in (("broadcast", 10), ("shuffled", 0)):
        monkeypatch.setattr(warc, "BROADCAST_ROWS", most)
        write_archives(pages, f"{scratch}/{name}")
        got = read_archives(spark, f"{scratch}/{name}").collect()
        assert len(archive_files(f"{scratch}/{name}")) >= 7
        assert {r.error for r in got} == {None}
        number = lambda uri: uri and int(uri.rpartition(":")[2] or -1)
        want = []
        for page, _, html in rows:
            content = (html or "").encode()
            revisit = html == LARGE and page != 1039
            want.append((-1 if page is None else page, "revisit" if revisit else "response", len(content), hashlib.sha1(content).hexdigest(),
                         1039 if revisit else None, None if revisit else content))
        listed = [(number(r.record_id), r.record_type, r.payload_bytes, r.payload_digest, number(r.refers_to), r.payload and bytes(r.payload)) for r in got]
        listed = [(*r[:5], b"" if r[1] == "response" and r[5] is None else r[5]) for r in listed]
        assert sorted(listed, key=str) == sorted(want, key=str)
    assert "https://b.test/%0D%0AX: 1" in {r.url for r in got}
    write_archives(pages.limit(0), f"{scratch}/empty")
    assert read_archives(spark, f"{scratch}/empty").count() == 0


def test_frames_follow_the_format(spark, scratch):
    """The first frame of an archive holds the dictionary that all other frames need."""
    write_archives(spark.createDataFrame(made_up_pages(), "page_id long, url string, html string").coalesce(1), f"{scratch}/a")
    data = open(archive_files(f"{scratch}/a")[0], "rb").read()
    magic, size = struct.unpack_from("<II", data)
    assert magic == 0x184D2A5D
    packed = zstandard.ZstdCompressor().compress(data[8: 8 + size])
    again = struct.pack("<II", magic, len(packed)) + packed + data[8 + size:]
    assert [r for r, _ in frames(memoryview(again))] == [r for r, _ in frames(memoryview(data))]
    assert len(list(frames(memoryview(data)))) == len(made_up_pages())


def test_damaged_archives(spark, scratch):
    record = warc.record_bytes("urn:page:1", "u", b"text", hashlib.sha1(b"text").hexdigest(), None, "2024-01-01T00:00:00Z")
    damaged = {
        "good": record, "digest": record.replace(b"text", b"tExt"), "length": record + b"x", "version": record[5:],
        "header": record.replace(b"WARC-Date", b"Other"), "answer": record.replace(b"Content-Length: 4", b"Content-Length: 5"),
    }
    for name, content in damaged.items():
        with open(f"{scratch}/{name}.warc.zst", "wb") as out:
            out.write(zstandard.ZstdCompressor().compress(content) * 2)
    whole = zstandard.ZstdCompressor().compress(record)
    for name, content in {"cut": whole + whole[:-5], "noise": whole + b"no frame at all", "short": whole + b"abc"}.items():
        with open(f"{scratch}/{name}.warc.zst", "wb") as out:
            out.write(content)
    found = {}
    for r in read_archives(spark, scratch).collect():
        found.setdefault(r.archive.rpartition("/")[2].partition(".")[0], []).append(r.error)
    assert found.pop("good") == [None, None]
    for name in ("cut", "noise", "short"):  # what comes before the fault is read
        first, second = found.pop(name)
        assert first is None and second
    assert len(found) == 5 and all(e[0] and e[0] == e[1] for e in found.values())
