"""Main text extraction from made-up pages whose content is known."""

from ledgerlake.llm.page_text import main_text

PAGE = """<!DOCTYPE html><html><head><title>no</title><style>p{{}}</style><script>var a="</p><p>no";</script></head><body class="header-page">
<nav><ul><li><a href="/x">Menu</a></ul></nav><!-- <p>no</p> --><div class="box">Same words on each page</div><div class="ad-box">Buy {0}</div>
<article><h1>Title&nbsp;{0} &amp; more</h1><p><b>First  {0}<br>line
<p>Second &lt;{0}&gt;</p><ul><li>one {0}<li>two {0}</ul></article><div id="comments"><p>I disagree {0}</p></div><form>Name {0}</form><footer>&copy; {0}"""


def test_content_is_kept_and_the_rest_removed(spark):
    rows = [(i, "http://Site.example/%d" % i, PAGE.format(i), 1) for i in range(20)]
    rows += [(100, None, None, 1), (101, "x", "", 1), (102, "http://other.example", "plain & <i>simple</i> &am", 1), (103, "http://other.example", "<p>" * 3000 + "deep", 1),
             (104, "http://one.example", "<div>a</div>b<", 1), (105, "http://two.example", "<!-- open", 1), (3, "http://site.example/3", PAGE.format(3), 1)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, TEXT int").repartition(4)
    got = main_text(pages)
    assert got.columns == ["page_id", "url", "text"] and got.count() == len(rows)
    text = {r.page_id: r.text for r in got.collect()}
    for i in range(20):
        assert text[i] == f"Title {i} & more\nFirst {i} line\nSecond <{i}>\none {i}\ntwo {i}"
    assert [text[i] for i in range(100, 106)] == ["", "", "plain & simple &am", "deep", "a\nb<", ""]


def test_copies_of_one_page_keep_their_text(spark):
    pages = spark.createDataFrame([(i, "http://a.example", "<p>only this") for i in range(50)], "page_id long, url string, html string")
    assert {r.text for r in main_text(pages).collect()} == {"only this"}
    assert main_text(pages.limit(0)).count() == 0


def test_tables_and_short_lists_stay_on_small_and_large_hosts(spark):
    """Made-up pages: cells and list entries take few values, the line above them is the same on each page."""
    cells = ["Yes"] * 20 + ["No"] * 10
    rows = [(0, "http://single.example", "<article><table><tr>" + "".join(f"<td>{c}" for c in cells) + "</table></article>")]
    want = {0: "\n".join(cells)}
    for size in (40, 3000):
        for i in range(size):
            entry, marks = f"colour {i % 4}", ["Yes" if i >> bit & 1 else "No" for bit in range(4)]
            page = f"<div>All rights reserved</div><article><ul><li>{entry}</ul><table><tr>" + "".join(f"<td>{m}" for m in marks) + "</table></article>"
            rows.append((size + i, f"http://host{size}.example/{i}", page))
            want[size + i] = "\n".join([entry, *marks])
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(4)
    assert {r.page_id: r.text for r in main_text(pages).collect()} == want


def test_names_are_weak_evidence(spark):
    """Made-up pages whose content lies in elements with names or tags that often stand beside it."""
    body = "<h2 id='related'>Related work</h2><p>A long line of text that says something</p>"
    text = "Related work\nA long line of text that says something"
    around = ['<main class="with-sidebar">', '<div class="no-sidebar">', '<article class="post comments-open">', '<form action="/">', '<div class="widget">', "<nav>"]
    rows = [(i, f"http://host{i}.example", f"<body>{start}{body}<div class='side ad-box'>Buy</div>") for i, start in enumerate(around)]
    rows.append((10, "http://ten.example", f"<p>{'First words ' * 9}<div class='no-sidebar'>Short</div><h2 id='related-work'>Work</h2><div id='site-footer'>Imprint</div>"))
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    want = dict.fromkeys(range(len(around)), text) | {10: f"{'First words ' * 9}".strip() + "\nShort\nWork"}
    assert {r.page_id: r.text for r in main_text(pages).collect()} == want
