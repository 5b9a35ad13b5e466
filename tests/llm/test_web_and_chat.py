"""WARC archives, URL rules and conversations on small tables made up for the tests."""

import hashlib

import numpy as np
import pytest

from listwash.llm import conversations, url_rules, warc
from listwash.llm.jobs import page_verdicts
from listwash.session import new_location


def test_archives_ignore_marks_inside_payloads(spark, monkeypatch):
    monkeypatch.setattr(warc, "BLOCK_BYTES", 700)  # records reach over blocks
    fake = "<p>WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nabcde\r\n\r\nWARC/1.1\r\n"
    rows = [(1, "http://a", fake), (2, "u\r\nX: 1", "x"), (3, None, "x"), (4, "a", None), (5, "b", ""), (None, "c", "x"), (6, "d", "é" * 3000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = warc.read_archives(warc.write_archives(pages, new_location(spark, "warc"))).collect()
    by_id = {r.record_id: r for r in found}
    assert len(found) == len(rows)
    assert bytes(by_id["<urn:page:1>"].payload).decode() == fake
    assert by_id["<urn:page:6>"].payload_bytes == 6000
    assert {k for k, r in by_id.items() if r.record_type == "revisit"} == {"<urn:page:3>", "<urn:page:5>", "<urn:page:>"}
    assert by_id["<urn:page:3>"].refers_to == "<urn:page:2>" and by_id["<urn:page:3>"].payload_bytes == 1
    assert warc.read_archives(warc.write_archives(pages.limit(0), new_location(spark, "warc"))).collect() == []


def _archive(spark, path, raw):
    path.write_bytes(raw)
    return spark.createDataFrame([(str(path), len(raw))], "path string, n_bytes long")


def test_archives_of_others_and_long_headers(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "BLOCK_BYTES", 700)
    monkeypatch.setattr(warc, "HEADER_BYTES", 50)
    url = "http://a/" + "x" * 70_000 + "/WARC/1.1"
    info = b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 9\r\n\r\nmade: up\n\r\n\r\n"
    raw = info + b"".join(warc.record(i, url if i == 1 else "b", b"page %d" % i, None) for i in range(4))
    found = warc.read_archives(_archive(spark, tmp_path / "a.warc", raw)).collect()
    assert {r.record_id: bytes(r.payload) for r in found} == {None: b"made: up\n"} | {f"<urn:page:{i}>": b"page %d" % i for i in range(4)}
    assert {r.target_uri for r in found} == {None, "b", url}


@pytest.mark.parametrize("cut", ["inside", "end", "start"])
def test_a_broken_chain_is_an_error(spark, tmp_path, cut):
    records = [warc.record(i, "b", b"page %d" % i, None) for i in range(4)]
    raw = b"".join(records)
    at = {"inside": len(records[0]) + len(records[1]) - 6, "end": len(raw) - 1, "start": 0}[cut]
    with pytest.raises(Exception, match="broken archive"):
        warc.read_archives(_archive(spark, tmp_path / "a.warc", raw[:at] + raw[at + 1 :])).collect()


def test_archived_pages_equal_a_plain_grouping(spark):
    html = ["", None, "a", "b", "a", "é", "b", "a", "WARC/1.1\r\n\r\n", "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"] * 2
    pages = spark.createDataFrame([(i, "u", h) for i, h in enumerate(html)], "page_id long, url string, html string").repartition(3)
    expected = {}
    for i, h in enumerate(html):
        first = [h or "" for h in html].index(h or "")
        expected[f"<urn:page:{i}>"] = (len((h or "").encode()), None if first == i else f"<urn:page:{first}>")
    found = warc.read_archives(warc.write_archives(pages, new_location(spark, "warc"))).collect()
    assert {r.record_id: (r.payload_bytes, r.refers_to) for r in found} == expected
    assert all(hashlib.sha1(r.payload).digest() == warc.base64.b32decode(r.payload_digest) for r in found if r.payload is not None)


def test_only_the_chain_from_the_start_is_reached():
    at, successor = np.array([0, 5, 10, 17, 20, 31]), np.array([10, 17, 20, 31, 40, 99])
    assert warc.reachable(at, successor).tolist() == [True, False, True, False, True, False]
    assert warc.reachable(np.array([3]), np.array([9])).tolist() == [False]


def test_url_rules(spark):
    hosts = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/")]
    rules = [url_rules.host_rule(*r) for r in hosts] + [url_rules.word_rule("cheap-pills")]
    cases = {
        "http://A.example.COM/en/x?y": ("a.example.com", "/en/x", "example.com/en/", "block"),
        "https://m.www.example.com/en/#t": ("m.www.example.com", "/en/", "www.example.com/en/", "allow"),
        "https://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "https://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "https://x.net/es/1": ("x.net", "/es/1", "net/es/", "block"),
        "https://x.net/es": ("x.net", "/es", None, "allow"),
        "https://cheap-pills.org/": ("cheap-pills.org", "/", "cheap-pills", "block"),
        "https://x.com": ("x.com", "", None, "allow"),
        "no scheme.com/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "", "") for i, u in enumerate([*cases, None])], "page_id long, url string, rule string, token string")
    found = {r.page_id: tuple(r)[1:] for r in url_rules.judge_urls(pages, rules).collect()}
    assert found == dict(enumerate([*cases.values(), cases[None]]))
    assert url_rules.judge_urls(pages.limit(0), rules).collect() == []


def test_unwanted_hosts_are_blocked_and_others_stay(spark):
    # Hosts made up for the test.
    bad = "blog.adult-x.example.net m.casino-win.example.org free-bets.example.org m.ads-track.example.net ads7.example.org bestcasino24.example.net cheap-pills.example.org quickloans.example.org my-pharmacy.example.net lucky.casino freeporn.example.org:80"
    good = "adult-education.example.org student-loans.example.org sussex.example.net specialist.example.org pornic.example.fr alphabet.example.org uploads.example.net example.ad school-of-pharmacy.example.org essex-news.example.net"
    hosts = bad.split() + good.split()
    pages = spark.createDataFrame([(i, f"http://{h}/casino/porn") for i, h in enumerate(hosts)], "page_id long, url string")
    found = {hosts[r.page_id]: r.verdict for r in url_rules.judge_urls(pages, url_rules.unwanted_hosts()).collect()}
    assert found == dict.fromkeys(bad.split(), "block") | dict.fromkeys(good.split(), "allow")


def test_pages_name_a_rule_of_the_list_or_a_word(spark, tmp_path):
    # Hosts made up for the test.
    urls = ["http://a.com/", "http://casino.com/", "http://casino.org/", "http://plain.org/", None]
    spark.createDataFrame([(i, u, "") for i, u in enumerate(urls)], "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    found = {r.page_id: (r.rule, r.verdict, r.name_rule) for r in page_verdicts(spark, str(tmp_path)).collect()}
    assert found == {0: ("com/", "allow", None), 1: ("com/", "allow", None), 2: (None, "block", "casino"), 3: (None, "allow", None), 4: (None, "allow", None)}


def test_snapshots_of_a_conversation_collapse(spark):
    # Made-up chats: 2 and 3 begin 1, 5 copies 4, 6 shares only its first turn.
    long = [("user", "hi"), ("assistant", "hello"), ("user", None)]
    chats = {1: long, 2: long[:1], 3: long[:2], 4: [("user", "x"), ("assistant", "y")], 5: [("user", "x"), ("assistant", "y")], 6: [("user", "hi"), ("assistant", "no")]}
    rows = [(c, k, role, text, 0) for c, turns in chats.items() for k, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, rows[0], (None, 0, "user", "lost", 0)], "conv_id long, turn long, role string, text string, n_turns int")
    found = {r.conv_id: (r.n_turns, r.n_copies, r.text) for r in conversations.render(turns).collect()}
    assert {k: v[:2] for k, v in found.items()} == {1: (3, 1), 4: (2, 2), 6: (2, 1)}
    assert found[4][2] == "<|user|>\nx\n<|end|>\n<|assistant|>\ny\n<|end|>\n"
    assert conversations.render(turns.limit(0)).collect() == []
