from parcelcast.llm.page_text import extracted_pages, page_text

SCHEMA = "page_id bigint, url string, html string, host string, template string, text string"


def page(number, body="", shared="<p>Again.</p>"):
    """A made-up page whose template can only be told by its recurrence."""
    return (f"<html><head><title>T{number}</title></head><body><div id=top><a href=/>Start</a> <a href=/x>News</a></div>"
            f"<div><h1>Title {number}</h1><p>Text of page {number} &amp; more.<br>Still  the\nsame.{shared}{body}</div>"
            "<div><p>All times are local.</p></div></body></html>")


def article(number):
    return f"Title {number}\n\nText of page {number} & more. Still the same."


def test_template_of_a_site_is_removed(spark):
    rows = [(i, f"http://a.example/{i}", page(i), "x", "x", "x") for i in range(20)]
    rows += [(100, "http://b.example/", page(100), "x", "x", "x"), (101, None, page(101), "x", "x", "x"),
             (102, "http://a.example/", None, "x", "x", "x"), (103, "http://a.example/", "", "x", "x", "x"), rows[0]]
    found = extracted_pages(spark.createDataFrame(rows, SCHEMA))
    assert found.columns == ["page_id", "url", "text", "n_chars"]
    found = found.collect()
    assert len(found) == len(rows)
    texts = {row.page_id: row.text for row in found}
    for i in range(20):
        assert texts[i] == article(i) + "\n\nAgain."
    assert "All times are local." in texts[100]
    assert texts[102] == texts[103] == ""
    assert all(row.n_chars == len(row.text) for row in found)


def test_copied_articles_stay(spark):
    rows = [(i, f"http://a.example/{i}", page(min(i, 12)), "x", "x", "x") for i in range(60)]
    texts = {row.page_id: row.text for row in extracted_pages(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert texts[3] == article(3) + "\n\nAgain."
    assert texts[50] == article(12) + "\n\nAgain."


def test_pages_joined_in_parts_of_a_host(spark, monkeypatch):
    df = spark.createDataFrame([(i, f"http://a.example/{i}", page(i), "x", "x", "x") for i in range(20)], SCHEMA)
    whole = sorted(map(str, extracted_pages(df).collect()))
    monkeypatch.setattr("parcelcast.llm.page_text.MOST_BROADCAST", 0)
    assert sorted(map(str, extracted_pages(df).collect())) == whole


def test_parts_known_by_their_names():
    html = """<body class="has-sidebar"><header><h1>Site</h1></header><nav><li>Menu</nav><div class="cookie-notice">Cookies?</div>
      <main class="with-comments"><article><header><h1>Title</h1></header><p>One<p>Two <b>bold<i>er</b></i> text
      <ul><li>a<li>b</ul><div class="adBox ad">Buy</div><table><tr><td>1<td>2<tr><td>3</table><form>Search<input></form>
      <script>if (a < b) document.write("<p>no</p>")</script><pre>x  y</pre>tail</article>
      <section id="comments"><article class="comment">Reader</article></section></main><aside>Side</aside><footer>End</footer>"""
    assert page_text(html).split("\n\n") == ["Title", "One", "Two bolder text", "a", "b", "1 2", "3", "x y", "tail"]


def test_broken_and_deep_pages():
    assert page_text("no markup &lt;at all") == "no markup <at all"
    assert page_text("</div></p><p>a</b></div>b<") == "ab<"
    assert page_text("<div>" * 20_000 + "deep") == "deep"
    assert page_text("<p>" + "word " * 200_000) == ("word " * 200_000).strip()


def test_empty_table(spark):
    assert extracted_pages(spark.createDataFrame([], SCHEMA)).collect() == []
