from revlens.llm import html_text

SCHEMA = "page_id long, url string, html string, host string, article int"


def page(number, body, tail="</body></html>"):
    """An invented page of one site's template around ``body``."""
    return (
        f'<!DOCTYPE html><html><head><title>T{number}</title><style>p{{}}</style><script>var t="</p>";</script></head><body>'
        f'<nav><ul><li><a href="/a">menu {number}</a></li></ul></nav><!-- ad --><div class="ad">buy {number}</div>'
        f"{body}<footer>&copy; site {number}</footer>{tail}"
    )


def extracted(spark, rows):
    frame = spark.createDataFrame([(i, url, html, "x", 0) for i, url, html in rows], SCHEMA)
    return {r.page_id: r.text for r in html_text.main_text(frame).collect()}


def test_articles_of_a_shared_template(spark):
    rows = [
        (i, f"http://a.example/{i}", page(i, f"<article><h1>Head {i}</h1><p><b>One &amp;\n two<br><p>Three</b> {'more ' * i}</p>Licence.</article>"))
        for i in range(8)
    ]
    found = extracted(spark, rows)
    for i in range(8):
        last = " ".join(["Three", *["more"] * i])
        assert found[i] == f"Head {i}\nOne & two\n{last}\nLicence."


def test_an_article_without_a_telling_name(spark):
    text = "A long invented paragraph about nothing much. " * 5
    body = "<div class='wrap'><div class='hint'>short {0}</div><div class='story'><h2>H{0}</h2><p>{1}</p><div class='comments'><p>me too</p></div></div></div>"
    rows = [(i, "https://b.example/x", page(i, body.format(i, text * (1 + i % 2)))) for i in range(6)]
    found = extracted(spark, rows)
    assert all(found[i] == f"H{i}\n{(text * (1 + i % 2)).strip()}" for i in range(6))


def test_an_article_in_several_elements_without_telling_names(spark):
    body = "<div class='post'><h1>H{0}</h1><div class='lead'>Lead {0}</div><div class='text'><p>{1}</p></div></div>"
    rows = [(i, "https://e.example/x", page(i, body.format(i, "invented " * 50))) for i in range(6)]
    found = extracted(spark, rows)
    assert all(found[i] == f"H{i}\nLead {i}\n{('invented ' * 50).strip()}" for i in range(6))


def test_names_that_only_contain_a_word_for_boilerplate(spark):
    text = ("invented " * 50).strip()
    bodies = [
        "<main class='content has-sidebar'><p>{}</p></main>",
        "<article class='category-social'><p>{}</p></article>",
        "<div id='share-prices'><p>{}</p></div>",
        "<div class='share'><h1>Head</h1><div class='social'><p>{}</p></div></div>",  # carries most of the host's text
    ]
    other = "<div class='share-buttons'>send</div><div class='sidebar'>side</div>"
    rows = [(10 * k + i, f"http://f{k}.example/{i}", page(i, body.format(text) + other)) for k, body in enumerate(bodies) for i in range(3)]
    found = extracted(spark, rows)
    assert all(found[10 * k + i] == ("Head\n" if k == 3 else "") + text for k in range(4) for i in range(3))


def test_odd_pages(spark):
    found = extracted(
        spark,
        [
            (1, None, None),
            (2, "no url", ""),
            (3, "http://c.example/", "just text & more"),
            (4, "http://c.example/4", "<p>unclosed <b>tag <script>var x = 1"),
            (5, "http://d.example/", "<article><form>name</form><aside>side</aside><p>kept&nbsp;text</p>" + "<p>x</p>" * 3000),
            (6, "http://d.example/", page(6, "<article></article>")),
        ],
    )
    assert found[1] == found[2] == found[6] == ""
    assert found[3] == "just text & more"
    assert found[4] == "unclosed tag"
    assert found[5] == "kept text" + "\nx" * 3000


def test_elements_without_text_end_where_they_close():
    html = (
        "<p>one <svg class='a>b' /> two</p><button-group><p>three</p></button-group><p><math><mi>x</mi><mo>=</mo><mn>4</mn></math></p>"
        "<math/><p>five<svg><text>drawn</text></svg><button>press</button></p><p>six</p>"
    )
    assert html_text.Page(html).text(None) == "one two\nthree\nx=4\nfive\nsix"


def test_quotes_within_unquoted_values():
    html = "<article><p title=it's>one</p><p data-x = 'a>b' title=5\">two</p><p title=\"don't\">three</p></article>"
    assert html_text.Page(html).text(None) == "one\ntwo\nthree"


def test_comments_of_readers_in_the_article(spark):
    elements = ["<div class='user-comments'>{}</div>", "<div id='respond'>{}</div>", "<section class='discussion'>{}</section>", "<ol class='comment-thread'><div class=comments>{}</div></ol>"]
    text = ("invented " * 40).strip()
    rows = [(i, "http://g.example/", page(i, f"<article><p>{text}</p>{element.format('<p>me too</p>')}</article>")) for i, element in enumerate(elements)]
    assert set(extracted(spark, rows).values()) == {text}


def test_the_template_overrules_names_where_they_carry_the_text(spark):
    body = "<div class='share'><h1>H{0}</h1><p>{1}</p></div><div class='notice'>short {0}</div>"
    rows = [(i, "http://h.example/", page(i, body.format(i, "invented " * 60))) for i in range(6)]
    found = extracted(spark, rows)
    for i, _, html in rows:
        assert found[i] == f"H{i}\n{('invented ' * 60).strip()}" != html_text.Page(html).text(None)


def test_an_empty_table(spark):
    assert html_text.main_text(spark.createDataFrame([], SCHEMA)).count() == 0
