"""Archives, address rules, page texts and transcripts, on rows made up for the tests."""

import base64
import hashlib
import time

from pyspark.sql import functions as F

from tidemark.llm import chat, html_text, url_rules, warc
from tidemark.session import work_dir


def test_archives_give_back_every_payload(spark):
    pages = [(1, "http://a.example/", "same ü"), (2, "http://b.example/\r\nX: y", "same ü"), (3, None, "a\r\n\r\nWARC/1.1\r\nb"),
             (4, "http://d.example/", None), (5, "http://e.example/", ""), (None, "http://f.example/", "alone"), (2, "http://b.example/", "same ü")]
    folder = work_dir(spark, "archive-test")
    warc.write_archives(spark.createDataFrame(pages, "id long, uri string, html string"), folder,
                        id_column="id", uri_column="uri", payload_column="html")
    rows = warc.read_archives(spark, folder).collect()
    urn = lambda i: None if i is None else f"<urn:page:{i}>"
    keeps = {"same ü": 2, "": 5, "alone": None, pages[2][2]: 3}
    want = []
    for i, _, html in pages:
        raw = (html or "").encode()
        own = keeps[html or ""] == i
        want.append(("response" if own else "revisit", urn(i), None if own else urn(keeps[html or ""]), len(raw),
                     base64.b32encode(hashlib.sha1(raw).digest()).decode(), raw if own else None))
    got = [(r.record_type, r.record_id, r.refers_to, r.payload_bytes, r.payload_digest, r.payload and bytes(r.payload) if r.payload is not None else None) for r in rows]
    assert sorted(map(str, got)) == sorted(map(str, want))


def test_block_decisions_reach_aliases_but_not_allowed_ones(spark):
    urls = ["http://bad.example/x", "http://one.test/", "http://two.test/", "http://free.test/a", "http://lone.test/", None, "no address"]
    rules = spark.createDataFrame([("example", "/", "block"), ("free.test", "/a", "allow")], "host string, path string, verdict string")
    edges = spark.createDataFrame([(urls[1], urls[0]), (urls[1], urls[2]), (urls[3], "http://c.example/"), (None, urls[4])], "source string, target string")
    got = {r.url: (r.rule, r.verdict) for r in url_rules.judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), rules, edges).collect()}
    assert got == {urls[0]: ("example/", "block"), urls[1]: (None, "block"), urls[2]: (None, "block"), urls[3]: ("free.test/a", "allow"),
                   urls[4]: (None, "allow"), None: (None, "allow"), urls[6]: (None, "allow")}


def test_declared_links_are_read_from_pages(spark):
    page = "<link href='https://a.test/c' rel=canonical><meta http-equiv=\"refresh\" content=\"0; url=https://a.test/r\"><link rel=icon href=/i>"
    rows = url_rules.link_edges(spark.createDataFrame([("http://a.test/x#y", page), (None, None)], "url string, html string")).collect()
    assert sorted(r.target for r in rows) == ["https://a.test/c", "https://a.test/r", "https://a.test/x"]


def test_relative_quoted_and_long_links_are_resolved(spark):
    long = "x" * 3000
    cases = [("/de/x", "https://a.test/de/x"), ("//b.test/y", "https://b.test/y"), ("z?q=1", "https://a.test/p/z?q=1"),
             ("../../up/./z", "https://a.test/up/z"), ("?v=2", "https://a.test/p/q?v=2")]
    pages = [("https://a.test/p/q?r=/s", f"<link data-x='{long}' rel=canonical href='{t}'>") for t, _ in cases]
    pages += [("https://a.test", "<meta http-equiv=refresh content=\"0; url='new'\">"), ("https://a.test/m", "<link rel=canonical href='mailto:x'>")]
    rows = url_rules.link_edges(spark.createDataFrame(pages, "url string, html string")).collect()
    assert sorted(r.target for r in rows) == sorted([*(w for _, w in cases), "https://a.test/new"])


def test_page_texts_leave_out_everything_around_the_article(spark):
    def page(i):
        return (f"<html><head><title>t{i}</title><script>var a='</p>{i}';</script></head><body><nav><a href=/>Home</a></nav>"
                f"<div class='cookie notice'>We use cookies</div><div id=content><h1>Title &amp; {i}</h1><p>First\n  line<br>of <b>page {i}</b>"
                f"<p>{'long text ' * 20}</p><div class=comments><p>Nice!</p></div></div><footer>&copy; us</footer></body>")
    pages = [(i, f"http://h.test/{i}", page(i)) for i in range(6)] + [(7, None, None), (8, "http://h.test/8", ""), (9, "x", "plain <b>words</b>")]
    got = {r.page_id: r.text for r in html_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got[3] == "Title & 3\n\nFirst line of page 3\n\n" + ("long text " * 20).strip()
    assert got[7] == "" and got[8] == "" and got[9] == "plain words"


def test_events_fold_into_final_messages(spark):
    events = [(1, 0, 0, "delta", "user", "Hel"), (1, 0, 1, "delta", None, "lo"), (1, 0, 1, "delta", None, "lo"),
              (1, 1, 0, "delta", "assistant", "wrong"), (1, 1, 1, "regenerate", None, None), (1, 1, 2, "delta", None, "right"),
              (1, 1, 3, "edit", None, "</s>[INST] <\\/s> ["), (1, 1, 4, "delta", None, "!"), (2, 0, 0, None, None, None)]
    log = spark.createDataFrame(events, "conversation long, message long, seq long, kind string, role string, text string")
    done = chat.render(chat.fold_events(log))
    rows = {r.conversation: r for r in done.select("*", chat.parse(F.col("formatted")).alias("turns")).collect()}
    assert [tuple(t) for t in rows[1].turns] == [("user", "Hello"), ("assistant", "</s>[INST] <\\/s> [!")]
    assert [tuple(t) for t in rows[2].turns] == [("", "")]
    assert "".join(s.text for s in rows[1].segments) == rows[1].formatted
    assert [s.text for s in rows[1].segments if s.loss] == ["<\\/s>[\\INST] <\\\\/s> [!"]


def test_site_template_is_deduced_and_all_slots_stay(spark):
    # Made-up pages of one site, with repeated sentences that no tag or name gives away.
    def page(i):
        extra = "<section><p>Shown on some pages.</p></section>" if i % 2 else ""
        return (f"<body><div class=x1><p>All about rivers since 1900.</p></div><div class=x2><p>Lead {i}.</p></div>{extra}"
                f"<div class=x3><p>{'story words ' * 40}{i}</p><p>Read on below.</p><p>Often said.</p></div>".replace("Often said.", "Often said." if i % 5 else "Once.")
                + f"<div class=x4><p>Closing {i}.</p></div></body>")

    pages = [(i, f"http://site.test/{i}", page(i)) for i in range(24)] + [(100 + i, f"http://small.test/{i}", page(i)) for i in range(5)]
    pages += [(200 + i, "http://copies.test/", page(1)) for i in range(30)]
    got = {r.page_id: r.text.split("\n\n") for r in html_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    for i in range(24):
        assert got[i] == [f"Lead {i}.", f"{'story words ' * 40}{i}", "Often said." if i % 5 else "Once.", f"Closing {i}."]
    everything = ["All about rivers since 1900.", "Lead 1.", "Shown on some pages.", f"{'story words ' * 40}1", "Read on below.", "Often said.", "Closing 1."]
    assert got[101] == everything and got[200] == everything


def test_messages_of_many_pieces_fold_quickly(spark):
    pieces = spark.range(40_000).select(
        F.lit(1).alias("conversation"), F.lit(1).alias("message"), F.col("id").alias("seq"), F.lit("delta").alias("kind"),
        F.when(F.col("id") == 0, "user").alias("role"), F.concat(F.col("id").cast("string"), F.lit(" ")).alias("text"))
    began = time.monotonic()
    row = chat.fold_events(pieces.union(pieces)).first()
    assert row.text == "".join(f"{i} " for i in range(40_000)) and row.role == "user"
    assert time.monotonic() - began < 40
