"""Main text of small pages built here, and of the given ones."""

import re

from moderato.llm import jobs, pages
from moderato.llm.common import read


def texts(spark, rows):
    table = spark.createDataFrame([(*r, "x") for r in rows], "page_id int, url string, html string, text string")
    return {r.page_id: r.text for r in pages.extract(table).collect()}


def test_article_without_frame(spark):
    page = (
        "<html><head><title>t</title><style>p{}</style></head><body><nav><a>Home</a></nav><!-- <p>no</p> -->"
        '<div class="ad">Buy</div><article><h1>A &amp; B</h1><p>one\n two<br>three<p>four <b>fi</b>ve</p>'
        '<script>var a="</p>";</script><div class="reader comments"><p>me too</p></div><form>mail <input></form></article>'
        "<footer>&copy; x</footer></body></html>"
    )
    assert texts(spark, [(1, "http://a/b", page)]) == {1: "A & B\none two three\nfour five"}


def test_shared_lines_go_where_no_article_is_marked(spark):
    page = "<div>Top</div><div>Links</div><p>text {}</p><p>Top</p><div>Bottom</div>"
    rows = [(i, f"https://site.example/p/{i}?q=1", page.format(i)) for i in range(5)]
    assert texts(spark, rows) == {i: f"text {i}" for i in range(5)}


def test_equal_articles_stay(spark):
    page = "<div>Top</div><article><p>same</p></article>"
    assert texts(spark, [(1, "http://a/1", page), (2, "http://a/2", page), (2, "http://a/2", page)]) == {1: "same", 2: "same"}


def test_copies_without_an_article_keep_their_text(spark):
    page = "<div>Top</div><p>text {}</p><div>Bottom</div>"
    for order in ("aab", "abb", "aabb", "aaabbbccc"):
        rows = [(i, f"http://{order}/{i // 2}", page.format(x)) for i, x in enumerate(order)]
        assert texts(spark, rows) == {i: f"text {x}" for i, x in enumerate(order)}
    assert texts(spark, [(i, "http://a/1", page.format(1)) for i in range(3)]) == dict.fromkeys(range(3), "Top\ntext 1\nBottom")


def test_labelled_paragraphs_go_and_shared_passages_stay(spark):
    page = '<article><h1>On {0}</h1><p class="notice">Read our <b>offers</b></p><p>a proverb</p><ul><li class="ad">Buy<li>{0}</ul></article>'
    rows = [(i, f"http://a/{i}", page.format(i)) for i in range(3)]
    assert texts(spark, rows) == {i: f"On {i}\na proverb\n{i}" for i in range(3)}


def test_notices_that_all_articles_repeat_go(spark):
    page = "<article><p>Read our offers</p><h1>On {0}</h1><p>words of article {0} that no other article has</p>{1}<p>Write to us</p></article>"
    rows = [(i, f"http://a/{i:02}", page.format(i, "<p>a proverb</p>" if i % 3 else "")) for i in range(20)]
    expected = {i: f"On {i}\nwords of article {i} that no other article has" + ("\na proverb" if i % 3 else "") for i in range(20)}
    assert texts(spark, rows) == expected
    same = "<article><h1>{}</h1><p>one long text that stands at many addresses</p></article>"
    assert texts(spark, [(i, f"http://a/{i}", same.format(i)) for i in range(9)]) == {
        i: f"{i}\none long text that stands at many addresses" for i in range(9)
    }


def test_odd_pages(spark):
    rows = [(1, None, None), (2, "http://a", ""), (3, None, "a < b > c"), (4, "http://b", "<p>x &am"), (5, "x", "<p " * 3000)]
    assert texts(spark, rows) == {1: "", 2: "", 3: "a < b > c", 4: "x &am", 5: ("<p " * 3000).strip()}
    assert texts(spark, []) == {}


def test_longest_common_subsequence():
    assert pages.common(list("abcbdab"), list("bdcaba")) and len(pages.common(list("abcbdab"), list("bdcaba"))) == 4
    assert pages.common([], ["a"]) == set()


def test_given_pages(spark, odd):
    table = read(spark, odd, "pages")
    got = {(r.page_id, r.text) for r in jobs.page_texts(spark, odd).collect()}
    assert len(jobs.page_texts(spark, odd).collect()) == table.count()
    expected = set()
    for r in table.collect():
        article = re.search(r"<article>(.*?)</article>", r.html or "", re.DOTALL)
        parts = re.split(r"</?(?:p|h1)>", article[1]) if article else []
        lines = [" ".join(pages.html.unescape(re.sub("<[^>]*>", " " if "<br>" in x else "", x)).split()) for x in parts]
        expected.add((r.page_id, "\n".join(x for x in lines if x)))
    assert got == expected


def test_unclosed_tags_take_no_time(spark):
    broken = ["<a href=x " * 100_000, "<script " * 100_000, "<!x " * 200_000, "<p \"'" * 100_000]
    rows = [(i, f"http://h.example/{i}", f"<article>Kept {i}.</article>{b}") for i, b in enumerate(broken)]
    got = pages.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted(r.text.split("\n")[0][:7] for r in got) == [f"Kept {i}." [:7] for i in range(4)]
