import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from gradewise.llm import html_text
from gradewise.llm.html_text import extract_text, main_text
from gradewise.llm.line_dedup import drop_boilerplate
from gradewise.llm.mixing import mix_sources
from gradewise.llm.quality import fit_ordinal, grade_documents, train_quality_model
from gradewise.llm.url_filter import judge_urls, labelled_urls, train_url_model, url_host
from gradewise.sources import read_table
from tests.llm.brute import words

DOCS = "doc_id long, text string, source string, n_lines string, part string"

# A made-up page: every part but the post is noise.
PAGE = """<html><head><title>T</title><style>p{}</style></head><body><header><h1>Site</h1></header>
<div class="menu"><a href=1>Home page of this site</a></div>
<div id="cookie-notice">We use cookies to make this long notice appear on every page. Accept them now.</div>
<div class="wrap"><div class="post"><h2>Title here</h2><div><p>First paragraph &amp; text with <a href=x>a link</a> in it.
<p>Second   one,<br>broken.<ul><li>one<li>two</ul></div></div>
<div class="sidebar"><p>Other articles that you may like, with plenty of text in it to fool a density measure.</p></div></div>
<section class="comments"><p>Reader: a very long comment that should not be there at all, whatever it says.</p></section>
<form><p>Enter your mail</p></form><script>var x = "<p>no</p>"</script><div class="footer">(c) 2020</div></body></html>"""


def test_main_text_drops_all_but_the_article(spark):
    article = "Title here\nFirst paragraph & text with a link in it.\nSecond one, broken.\none\ntwo"
    assert main_text(PAGE) == article
    assert main_text("<article><h1>Short</h1><p>Tiny.</p></article><footer>A much longer footer text</footer>") == "Short\nTiny."
    assert [main_text(x) for x in (None, "", "plain", "<p>a", "<!-- x -->", "</p></b>")] == ["", "", "plain", "a", "", ""]
    assert main_text("<div>" * 5000 + "deep") == "deep"
    rows = spark.createDataFrame([(1, PAGE, "old"), (2, None, "old")], "page_id int, html string, text string")
    assert [r.text for r in extract_text(rows).orderBy("page_id").collect()] == [article, ""]
    assert extract_text(rows.limit(0)).count() == 0


def test_main_text_keeps_an_article_inside_noisy_names():
    """Made-up pages whose wrappers or headings carry words that elsewhere mark noise."""
    body = "<h2 id='search'>Search</h2><p>The first paragraph of a long article.</p><p>Its second paragraph, longer still.</p>"
    text = "Search\nThe first paragraph of a long article.\nIts second paragraph, longer still."
    side = "<div class='sidebar'><p>Other pages</p></div>"
    for opening in ("div class='has-sidebar'", "div class='page no-sidebar'", "div class='widget'", "form id='aspnetForm'"):
        tag = opening.split()[0]
        assert main_text(f"<body><{opening}><div>{body}</div>{side}</{tag}></body>") == text
        assert main_text(f"<body><{opening}><article>{body}</article>{side}</{tag}></body>") == text
    section = "<section id='discussion'><h2 id='related-work'>Related work</h2><p>What others found.</p></section>"
    assert main_text(f"<article>{body}{section}</article>") == f"{text}\nRelated work\nWhat others found."
    readers = "<section id='comments'>" + "<div class='comment'><p>A reader's long remark on all of this.</p></div>" * 9 + "</section>"
    assert main_text(f"<body><div>{body}</div>{readers}</body>") == main_text(f"<article>{body}</article>{readers}") == text


def plain_page(draw: random.Random, sections: int) -> tuple[str, str]:
    """A made-up page without telling tags or names: only the density of its text shows the article."""
    sentence = lambda low, high: " ".join(draw.choices(["stone", "river", "a", "mountain", "of", "light"], k=draw.randint(low, high)))
    body, lines = "", []
    for _ in range(sections):
        blocks = [sentence(2, 5)] + [sentence(40, 70) for _ in range(draw.randint(3, 6))]
        body += "<div>" + f"<h2>{blocks[0]}</h2>" + "".join(f"<p>{x}</p>" for x in blocks[1:]) + "</div>"
        lines += blocks
    menu = "".join(f"<li><a href='/{i}'>{sentence(1, 3)}</a></li>" for i in range(draw.randint(4, 12)))
    before = f"<div><ul>{menu}</ul></div><div>{sentence(4, 9)}</div>"
    after = f"<div><div>{sentence(3, 8)}</div><div><a href='/x'>{sentence(5, 9)}</a></div></div><div>{sentence(5, 12)}</div>"
    return f"<body>{before}<div>{body}</div>{after}</body>", "\n".join(lines)


def test_density_alone_finds_the_article(monkeypatch):
    draw = random.Random(4)
    pages = [plain_page(draw, 1 + i % 3) for i in range(60)]
    assert [main_text(html) for html, _ in pages] == [text for _, text in pages]
    monkeypatch.setattr(html_text, "_chosen", lambda page: bytearray(b"\x01" * len(page.tags)))
    assert not any(main_text(html) == text for html, text in pages)


def test_pages_without_article_text():
    menu = "<nav><a href='/'>Home</a><a href='/b'>More</a></nav>"
    assert main_text(f"<body>{menu}</body>") == ""
    assert main_text(f"<body>{menu}<article> </article><footer>An imprint with some words</footer></body>") == ""
    assert main_text("<article><p><a href='/x'>All of it is a link</a></p></article><footer>Imprint</footer>") == "All of it is a link"


def test_line_dedup_equals_brute_force(spark):
    draw = random.Random(8)
    common = [f"common line number {i}" for i in range(12)]
    rows = [(None, "a b c\ncommon line number 0", "s1", "", ""), (900, None, "s1", "", ""), (901, "", None, "", "")]
    for i in range(300):
        lines = [f"own text {i} {j}" for j in range(draw.randint(0, 4))] + ["Short one"]
        lines += [common[k] + " " * draw.randint(0, 1) for k in range(12) if draw.random() < 0.02 * (k + 1)]
        draw.shuffle(lines)
        rows.append((i, "\n".join(lines), draw.choice([None, *(f"s{x}" for x in range(14))]), "", ""))
    sites, first = {}, {}
    for i, text, source, *_ in sorted(rows, key=lambda r: -1 if r[0] is None else r[0]):
        for pos, line in enumerate((text or "").split("\n")):
            if words(line):
                sites.setdefault(line.strip(" "), set()).update([source] if source else [])
                first.setdefault(line.strip(" "), (i, pos))
    gone = lambda i, pos, line: len(sites.get(line.strip(" "), ())) >= 10 and first[line.strip(" ")] != (i, pos)
    want = {
        i: None if text is None else "\n".join(x for pos, x in enumerate(text.split("\n")) if not gone(i, pos, x))
        for i, text, *_ in rows
    }
    got = drop_boilerplate(spark.createDataFrame(rows, DOCS)).collect()
    assert len(got) == len(rows) and {r.doc_id: r.text for r in got} == want
    assert sum(r.n_removed for r in got) > 50
    assert sum("Short one" in (r.text or "").split("\n") for r in got) == 1
    assert drop_boilerplate(spark.createDataFrame([], DOCS)).count() == 0


def poured(sizes: dict, weights: dict, total: float, epochs: float) -> dict:
    """Targets by clamping and sharing again until no source is above its cap."""
    target, open_ = {}, set(sizes)
    while open_:
        left = total - sum(target.values())
        shares = {x: left * weights[x] / sum(weights[y] for y in open_) for x in open_}
        over = {x for x in open_ if shares[x] >= epochs * sizes[x]}
        if not over:
            return target | shares
        target |= {x: epochs * sizes[x] for x in over}
        open_ -= over
    return target


def test_carriage_returns_do_not_hide_common_lines(spark):
    """Made-up sites, half of which end their lines in another way."""
    rows = [(i, f"Read more{chr(13) * (i % 2)}\nown {i}", f"s{i}") for i in range(14)]
    got = drop_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert sum(r.n_removed for r in got) == 13


def test_mix_reaches_targets(spark):
    draw = random.Random(6)
    names = [None, "a", "b", "c", "d", "e"]
    rows = [(i, " ".join("w" * draw.randint(0, 60)), draw.choices(names, [1, 30, 2, 2, 4, 8])[0], "", "") for i in range(800)]
    rows += [(900, None, "a", "", ""), (901, "", "void", "", "")]
    weights = {None: 2, "a": 3, "b": 1, "c": 2, "d": 3, "e": 1, "void": 1}
    docs, table = spark.createDataFrame(rows, DOCS), spark.createDataFrame(list(weights.items()), "source string, weight int")
    got = mix_sources(docs, table).collect()
    sizes = {x: sum(len(words(r[1])) for r in rows if r[2] == x) for x in weights}
    want = poured(sizes, weights, 1.5 * sum(sizes.values()), 2)
    assert len(got) == len(rows)
    for source in weights:
        own = [r for r in got if r.source == source]
        assert {r.source_size for r in own} == {sizes[source]}
        assert own[0].target == pytest.approx(want[source])
        assert sum(r.taken for r in own) == pytest.approx(want[source], abs=len(own) / 20 + 2)
    assert all(0 <= r.taken <= 2 * r.size for r in got)
    again = mix_sources(docs.repartition(7), table).collect()
    assert {(r.doc_id, r.taken) for r in got} == {(r.doc_id, r.taken) for r in again}
    floor = mix_sources(docs, table, min_epochs=1).collect()
    assert all(r.size <= r.taken <= 2 * r.size for r in floor)
    assert mix_sources(spark.createDataFrame([], DOCS), table).count() == 0


def test_url_rules_and_parts(spark):
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/fr/": "block"}
    urls = {
        "https://A.Example.COM/en/1?x=/y#z": ("a.example.com", "/en/1", "example.com/en/", "block"),
        "http://www.example.com/en/#a": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://library.net?q=http://x/": ("library.net", "", None, "allow"),
        "ftp://net/fr/": ("net", "/fr/", "net/fr/", "block"),
        "no address": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    model = train_url_model(labelled_urls(spark))
    table = spark.createDataFrame([(x, "h", "f") for x in urls], "url string, host string, features string")
    got = judge_urls(table, rules, model).collect()
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in got} == urls
    assert judge_urls(table.limit(0), rules, model).count() == 0


def test_url_model_on_held_out_addresses(spark):
    rows = labelled_urls(spark).withColumn("fold", F.pmod(F.xxhash64("url"), F.lit(4)))
    right = total = 0
    for fold in range(4):
        model = train_url_model(rows.where(F.col("fold") != fold))
        got = judge_urls(rows.where(F.col("fold") == fold), {}, model).collect()
        right += sum((r.verdict == "block") == (r.label == 1) for r in got)
        total += len(got)
    assert right / total >= 0.8


def test_url_model_has_not_seen_the_pages(spark, tables_small, tables_medium):
    """No name in a labelled host, such as that of a site or its topic, occurs in the hosts that are judged."""
    common = ["", "www", "m", "blog", "forum", "example", "com", "org", "net"]
    names = lambda table: table.select(F.explode(F.split(url_host("url"), r"\.")).alias("name")).where(~F.col("name").isin(common))
    for folder in (tables_small, tables_medium):
        pages = read_table(spark, folder, "pages")
        assert names(labelled_urls(spark)).join(names(pages), "name").isEmpty()


def test_quality_model_on_held_out_texts(spark):
    """Made-up texts: shouting is poor, and insults are worse than that."""
    draw = random.Random(9)
    neutral, insults = [f"word{i}" for i in range(300)], ["dunce", "nitwit", "oaf", "dolt"]
    rows, ratings = [], []
    for i in range(900):
        text = draw.choices(neutral, k=draw.randint(20, 200))
        grade = draw.choice([0, 1, 2, 2, 2])
        if grade == 0:
            for _ in range(draw.randint(1, 5)):
                text[draw.randrange(len(text))] = draw.choice(insults)
        rows.append((i, " ".join(text).upper() if grade == 1 else " ".join(text), "", "", ""))
        ratings.append((i, grade))
    docs = spark.createDataFrame(rows + [(1000, None, "", "", ""), (1001, " .", "", "", "")], DOCS)
    rated = spark.createDataFrame(ratings + [(None, 1), (5000, 1), (3, None)], "doc_id long, grade int")
    model = train_quality_model(docs, rated.where("doc_id is null or doc_id < 600 or doc_id > 900"))
    assert (np.diff(model.thresholds) > 0).all()
    got = {r.doc_id: r for r in grade_documents(docs, model, reach=2).collect()}
    held_out = [(got[i], grade) for i, grade in ratings if i >= 600]
    assert np.mean([r.accepted == (grade == 2) for r, grade in held_out]) >= 0.95
    means = [np.mean([r.expected_grade for r, g in held_out if g == grade]) for grade in range(3)]
    assert means == sorted(means)
    assert all((got[i].expected_grade, got[i].accepted) == (None, False) for i in (1000, 1001))
    assert grade_documents(docs.limit(0), model, reach=2).count() == 0
    empty = train_quality_model(docs, rated.limit(0))
    assert len(empty.thresholds) == 0


def test_one_grade_only():
    model = fit_ordinal([np.array([1, 2])] * 5, np.full(5, 2))
    assert model.reach(np.zeros(1)).tolist() == [[1.0, 1.0]]
