import random
import time

from sluice.llm.extraction import extract_text, page_text

WORDS = [f"word{i}" for i in range(400)]


def prose(rnd, n):
    return " ".join(rnd.choice(WORDS) for _ in range(n))


def test_marked_article_is_read_without_its_surroundings():
    # A made-up page with broken markup, character references and every kind of surrounding.
    page = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style></head><body class=home>
    <header><h1>Site</h1></header><nav><ul><li><a href="/">Menu</a></ul></nav><!-- <p>old</p> -->
    <article><h1>A &amp; B&nbsp;&lt;i&gt;</h1><p><b>Bold
      start<br>next<p>x < y &copy;<script>var t="</p>";</script> end</p><div class="ad box">Buy</div>
      <form><p>Name</p></form><ul><li>one<li>t<i>w</i>o</ul><section id="comments"><p>First!</p></section></article>
    <aside>More</aside><footer>&copy; Site</footer><div class="cookie-notice">Cookies</div></body></html> tail"""
    assert page_text(page, None, None) == "A & B <i>\nBold start next\nx < y © end\none\ntwo"
    assert page_text(None, None, None) == page_text("", None, None) == page_text("<p> </p>", None, None) == ""
    assert page_text("just text", None, None) == "just text"


def test_template_is_deduced_where_nothing_is_marked(spark):
    rnd, rows, want = random.Random(6), [], {}
    for i in range(40):
        paragraphs = [prose(rnd, 40) for _ in range(rnd.randrange(1, 6))]
        body = "".join(f"<p>{p}</p>" for p in paragraphs)
        page = f"<body><div id=a><p>Welcome to our site</p></div><div id=b>{body}<p>All rights reserved</p></div><div id=c>{prose(rnd, 3)}</div></body>"
        rows.append((i, f"http://plain.example/{i}", page, "old"))
        want[i] = "\n".join(paragraphs)
    rows += [(90, "http://one.example/", "<body><div>single page</div></body>", "old"), (91, None, "<p>no host</p>", None)]
    rows += [(92, "http://plain.example/x", None, "old"), (93, "http://plain.example/y", "", "old"), (93, "http://plain.example/y", "", "old")]
    want |= {90: "single page", 91: "no host", 92: "", 93: ""}
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = extract_text(pages)
    assert found.columns == ["page_id", "url", "html", "text"]
    got = found.collect()
    assert len(got) == len(rows) and {r.page_id: r.text for r in got} == want
    assert extract_text(pages.limit(0)).count() == 0


def test_repeated_article_text_is_kept(spark):
    same = "<nav>menu</nav><article><p>The same text everywhere</p></article>"
    pages = spark.createDataFrame([(i, "http://a.example/", same + f"<footer>{i}</footer>") for i in range(30)], "page_id long, url string, html string")
    assert {r.text for r in extract_text(pages).collect()} == {"The same text everywhere"}


def test_own_article_wins_over_an_unmarked_slot(spark):
    # Made-up pages of three sections, whose body class differs.
    rows = [(i, "http://a.example/", f"<html><body class=s{'xyz'[i % 3]}><div>Offer {i}</div><article><p>Text {i}</p></article></body>") for i in range(30)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r.page_id: r.text for r in extract_text(pages).collect()} == {i: f"Text {i}" for i in range(30)}


def test_names_do_not_discard_what_holds_the_article():
    article = "<article><p>A text of some length</p><div class=share>Share</div></article>"
    for page in (
        f"<body class='no-sidebar'><nav>Menu</nav>{article}</body>",
        f"<body><form><nav>Menu</nav>{article}</form></body>",
        f"<body><div class='has-sidebar'><div class=ad>Buy</div>{article}</div></body>",
        "<body>" + article.replace("<article>", "<article class='post has-comments'>") + "<footer>Site</footer></body>",
        f"<body>{article}<div class=related><article>Another text, which is longer than the page's own article</article></div></body>",
    ):
        assert page_text(page, None, None) == "A text of some length", page


def test_damaged_pages_take_linear_time():
    started = time.monotonic()
    for damaged in ("<a ", "<a href='x", '<p title="', "<div>", "<!-- ", "<script>", "</div><b>", "<svg-icon ", "<p><q a=\"b\" ", "<aside><main>"):
        page_text(damaged * (1_000_000 // len(damaged)), None, None)
    assert time.monotonic() - started < 60
    assert page_text("<p>a < b and <b", None, None) == "a < b and <b"


def test_text_after_vector_graphics_and_in_blocks_with_common_words():
    page = "<article><p>A</p><svg class=i /><p>B</p><svg-icon name=x></svg-icon><title-x>C</title-x><svg><text>no</text></svg>"
    page += "<div class='share-price'>D</div><div class=form-factor>E</div><p id=related-work>F</p><div class='share-buttons'>no</div></article>"
    assert page_text(page, None, None) == "A\nB\nC\nD\nE\nF"
    assert page_text("<main><div class=widget>All there is</div></main>", None, None) == "All there is"


def test_notice_inside_every_article_belongs_to_the_template(spark):
    rnd = random.Random(4)
    texts = {i: prose(rnd, 30) for i in range(20)}
    rows = [(i, "http://a.example/", f"<body><article><p>{t}</p><p>Call us today</p></article></body>") for i, t in texts.items()]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r.page_id: r.text for r in extract_text(pages).collect()} == texts
