"""Main text of made-up web pages."""

from strata.llm.page_text import content_slots, extract_text

FRAME = ('<html><head><title>T</title><script>var t="</p>";</script></head><body><nav><a href="/x">Home {0}</a></nav>'
         '{1}<div class="ad">Buy {0}</div><footer>&copy; {0}</footer></body></html>')


def texts(spark, pages):
    df = spark.createDataFrame([(i, u, h, "clash") for i, (u, h) in enumerate(pages)], "page_id long, url string, html string, slot string")
    return {r.page_id: r.text for r in extract_text(df).collect()}


def test_article(spark):
    article = ("<article><h1>One &amp; two</h1><p><b>Bold.<br><p>Next\n  line &lt;x&gt; <i>a</i>b</p><form>no</form>"
               "<aside>no</aside><!-- <p>no</p> --><style>p{}</style><div class='user-comments'>no</div></article>")
    got = texts(spark, [("http://a.example/1", FRAME.format("x", article)), ("http://a.example/2", FRAME.format("y", article)[:-40])])
    assert got == dict.fromkeys((0, 1), "One & two\nBold.\nNext line <x> ab")


def test_names_do_not_hide_the_article(spark):
    pages = ['<main class="no-sidebar"><p>text</p></main>', '<article class="post comments-open">text</article>',
             '<div class="has-header"><article>text</article></div>', '<div class="sidebar"><main class="menu"><p>text</p></main></div>',
             '<main><article class="post share">text</article></main>',
             '<main><article>text</article><div class="comments"><article>no</article></div></main>',
             '<article class="sponsored">no</article><article>text</article><nav><article>no</article></nav>']
    got = texts(spark, [(f"http://d{i}.example", f"<body>{p}<p>end</p></body>") for i, p in enumerate(pages)])
    assert got == dict.fromkeys(range(len(pages)), "text")


def test_quotes_in_attributes(spark):
    pages = ["<article><p title=it's>Hello world</p><p>It isn't lost</p></article>", '<article><p title="a > b" x=\'">\'>Hello world</p><p>It isn\'t lost</p></article>',
             '<article><p a"b>Hello world</p><p x=">It isn\'t lost</p></article>', "<article><p x = 'a>b' y=>Hello world</p><p>It isn't lost</article>"]
    got = texts(spark, [(f"http://e{i}.example", f"<body>{p}<p>end</p></body>") for i, p in enumerate(pages)])
    assert got == dict.fromkeys(range(len(pages)), "Hello world\nIt isn't lost")


def test_slot_of_a_template_without_article(spark):
    page = lambda i: FRAME.format(i, f'<p>Welcome back</p><div class="text"><p>{"story " * 30}{i}</p></div>')
    got = texts(spark, [(f"http://b.example/{i}", page(i)) for i in range(5)])
    assert got == {i: f"{'story ' * 30}{i}" for i in range(5)}


def test_odd_rows(spark):
    got = texts(spark, [(None, None), ("", ""), ("no url", "plain text"), ("http://c.example", "<p>open <b>never closed"), ("x", "a < b & c")])
    assert got == {0: "", 1: "", 2: "plain text", 3: "open never closed", 4: "a < b & c"}
    assert content_slots(spark.createDataFrame([], "page_id long, html string, host string")).collect() == []
