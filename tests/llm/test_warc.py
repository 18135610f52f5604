import hashlib
import random

import numpy as np
import pytest

from fitserve.llm.warc import exits, page_records, reachable, read_warc, write_warc

SCHEMA = "page_id long, url string, html string, digest string"


def record(body: bytes, kind: bytes = b"resource") -> bytes:
    return (b"WARC/1.0\r\nWARC-Type: " + kind + b"\r\nContent-Length: %d\r\n\r\n" % len(body)
            + body + b"\r\n\r\n")


def test_pages_read_back_with_their_copies(spark, scratch_dir):
    whole = record(b"x" * 40).decode()  # a made-up record inside a page
    html = {1: "a" * 1000, 2: "a" * 1000, 3: "a" * 999, 4: "a" * 999, 5: None, 6: "",
            7: whole * 3 + "é" * 600, 8: "WARC/1.1\r\n", 9: "a" * 1000, 10: whole * 3 + "é" * 600,
            -3: "\r\n\r\n", 12: "WARC/1.1\r\nContent-Length: 99999\r\n\r\n"}
    rows = [(page, None if page == 5 else f"http://site/{page}\r\nX: y", text, "clash")
            for page, text in html.items()]
    folder = f"{scratch_dir}/warc"
    write_warc(spark.createDataFrame(rows, SCHEMA).repartition(2), folder)
    archive = read_warc(spark, folder)
    found = {row[0]: tuple(row[1:]) for row in page_records(archive).collect()}
    refers = {1: 9, 2: 9, 7: 10}
    assert found == {
        page: (len((text or "").encode()), hashlib.sha1((text or "").encode()).hexdigest(),
               "revisit" if page in refers else "response", refers.get(page))
        for page, text in html.items()}
    payloads = {row.headers["warc-record-id"]: bytes(row.payload) for row in archive.collect()}
    assert payloads["<urn:page:10>"].decode() == html[10]


@pytest.fixture
def ranges_of(spark):
    """Lets Spark read files in ranges of so many bytes."""
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")

    def set_size(size):
        for name in names:
            spark.conf.set(name, size)

    yield set_size
    for name in names:
        spark.conf.unset(name)


def read(spark, folder, files):
    """The records of made-up archives: their places and payloads by file."""
    for name, data in files.items():
        with open(f"{folder}/{name}", "wb") as file:
            file.write(data)
    found = {name: [] for name in files}
    for row in read_warc(spark, folder).orderBy("offset").collect():
        found[row.file.rsplit("/", 1)[1]].append((row.offset, bytes(row.payload)))
    return found


@pytest.mark.parametrize("size", [4000, 1 << 27])
def test_only_the_chain_from_the_start_counts(spark, scratch_dir, ranges_of, size):
    ranges_of(size)
    inner = record(b"false " * 150)
    payloads = [b"first", inner * 2 + b"WARC/1.0\r\n", b"", inner, b"\n" + inner * 9, b"WARC/1.1\r\n\r\n", b"x\r\n"]
    chain = b"".join(map(record, payloads))
    files = {"a": chain + b"WARC/1.0\r\nbad", "b": b"junk" + record(b"x"), "c": b"", "d": chain,
             "e": chain[:-1], "f": chain + b"\n" + chain, "g": b"\n" + record(b"x"), "h": b"1\r\n" + record(b"")[10:],
             "i": record(b"x").replace(b": 1", b": " + b"9" * 5000)}
    found = read(spark, scratch_dir, files)
    assert [payload for _, payload in found["a"]] == payloads
    places = [sum(len(record(payload)) for payload in payloads[:count]) for count in range(len(payloads))]
    assert found["d"] == list(zip(places, payloads)) == found["f"] == found["a"]
    assert found["e"] == found["d"][:-1]
    assert not any(found[name] for name in "bcghi")


def test_random_archives_equal_a_walk(spark, scratch_dir, ranges_of):
    ranges_of(2000)
    rng = random.Random(5)
    parts = [b"\r\n", b"\n", b"WARC/1.", b"WARC/1.0\r\n", b"\r\n\r\n", b"\xff", record(b"ab"), record(b""),
             b"Content-Length: 7\r\n", b"word " * 150]
    files, walked = {}, {}
    for number in range(15):
        payloads = [b"".join(rng.choices(parts, k=rng.randint(0, 8))) for _ in range(rng.randint(1, 6))]
        files[str(number)] = b"".join(map(record, payloads))
        walked[str(number)] = payloads
    found = read(spark, scratch_dir, files)
    assert {name: [payload for _, payload in rows] for name, rows in found.items()} == walked


def test_pointer_jumping_equals_a_walk():
    rng = random.Random(4)
    for _ in range(200):
        begins = np.array(sorted(rng.sample(range(60), rng.randint(0, 20))), dtype=np.int64)
        nexts = begins + np.array([rng.randint(1, 9) for _ in begins], dtype=np.int64)
        links, at, walked = dict(zip(begins.tolist(), nexts.tolist())), 0, set()
        while at in links:
            walked.add(at)
            at = links[at]
        assert set(begins[reachable(begins, nexts, begins == 0)].tolist()) == walked
        for begin, end in zip(begins.tolist(), exits(begins, nexts).tolist()):
            while begin in links:
                begin = links[begin]
            assert begin == end


def test_no_pages(spark, scratch_dir):
    write_warc(spark.createDataFrame([], SCHEMA), f"{scratch_dir}/warc")
    assert read_warc(spark, f"{scratch_dir}/warc").count() == 0
