"""Archives and main texts of small made-up pages."""

import hashlib
import random

from quotemart.llm.extraction import extract_pages, main_text
from quotemart.llm.warc import archive_pages, url_key

PAGE = """<html><head><title>T</title><style>p{}</style></head><body class="has-sidebar"><nav><a href=/>Home</a></nav><header>Site</header>
<div class="cookie-notice">We use cookies on this site to make it work well for everybody who reads it every day.</div>
<article><h1>Title &amp; more</h1><p>First   paragraph<br>goes <b>on</b> &lt;here&gt;.<p>Ok.</p><aside>Advert text</aside><script>var a="</p>";</script>
<form><input>Search this</form><section class="comments"><p>A reader says that this is a very good article and so on and on and on.</p></section></article>
<footer>&copy; All rights</footer>"""


def test_main_text():
    assert main_text(PAGE) == "Title & more\nFirst paragraph goes on <here>.\nOk."
    assert main_text("") == main_text("<p") == main_text("<nav>Menu</nav>") == ""


def test_pages_without_an_article_follow_the_density_rules():
    links = "<ul>" + "<li><a href=/x>Some link to another page</a></li>" * 5 + "</ul>"
    body = "<p>It was the first of the days that the people of the town had to go to the river and back.</p><p>They did.</p>"
    assert main_text(f"<body><div>{links}</div><div>{body}</div></body>") == (
        "It was the first of the days that the people of the town had to go to the river and back.\nThey did.")


def test_names_of_surrounding_elements_do_not_hide_the_article():
    article, teaser = "<h1>News</h1><p>It was the first of the days that the people had to go to the river.</p>", "<article><p>Read this too.</p></article>"
    wanted = "News\nIt was the first of the days that the people had to go to the river."
    assert main_text(f"<div class='layout has-sidebar'><article>{article}</article><div id=comments><article class=comment>Good.</article></div></div>") == wanted
    assert main_text(f"<form id=page><main>{article}<div class=comments>{teaser}</div></main></form>") == wanted
    assert main_text(f"<article class='post category-social'>{article}</article>") == wanted
    assert main_text(f"<article>{article}</article><div class=related>{teaser}</div>") == wanted
    assert main_text(f"<div>{article}</div><div class=related>{teaser}</div>") == wanted


def test_pages_in_other_languages_and_of_short_lines_keep_their_text():
    menu = "<ul>" + "<li><a href=/x>Главная страница сайта</a></li>" * 5 + "</ul>"
    russian = "Утром жители города пошли к реке, потому что вода поднялась выше обычного уровня."
    assert main_text(f"<div>{menu}</div><div><p>{russian}</p><p>Так было.</p></div>") == f"{russian}\nТак было."
    lines = ["The river is on the left,", "the town is on the right,", "and the road to the sea", "is in the light."]
    assert main_text(f"<div>{menu}</div>" + "".join(f"<p>{x}</p>" for x in lines)) == "\n".join(lines)
    assert main_text("<div>Home</div>") == ""


def test_articles_keep_headings_sections_and_links():
    """Made-up articles whose names and links look like those of menus."""
    long_link = "<p><a href=/x>The whole report of the committee on the river and the town can be read on its own page today</a></p>"
    cases = {
        "<article><h2 id='related-work'>Related work</h2><p>Text.</p></article>": "Related work\nText.",
        "<article><section id='search-and-rescue'><h3>Search</h3><p>They searched.</p></section></article>": "Search\nThey searched.",
        f"<article><p>Short line.</p>{long_link}</article>": "Short line.\nThe whole report of the committee on the river and the town can be read on its own page today",
        "<article><section id=search><p>How search works.</p></section><p class=share-price>Up.</p></article>": "How search works.\nUp.",
        "<article><p>Text.</p><div class='related-posts'><p>Read this.</p></div><div class='ad-slot box'>Buy</div><ul><li><a href=/>Next page</a></li></ul></article>": "Text.",
    }
    assert {page: main_text(page) for page in cases} == cases


def test_articles_equal_what_was_put_into_them():
    """Made-up pages from known parts: the text must be the article's lines and nothing else."""
    rng = random.Random(9)
    names = ["lead", "search-and-rescue", "social-history", "comment-on-law", "notice-of-1901", "widget-makers"]
    asides = ["<aside>Aside</aside>", "<div class=advert>Buy this now</div>", "<nav><a href=/>Home</a></nav>", "<script>a='<p>x'</script>",
              "<section class=comments><p>A reader wrote this.</p></section>", "<form><input> Send</form>", "<!-- hidden -->", "<style>p{}</style>"]
    for _ in range(300):
        lines, body = [], []
        for _ in range(rng.randint(1, 8)):
            line = " ".join(rng.choice(["the", "river", "AT&T", "a<b", "é", "of", "town"]) for _ in range(rng.randint(1, 40)))
            lines.append(line)
            tag, name = rng.choice(["p", "h2", "div", "li", "blockquote"]), rng.choice(names)
            body.append(f"<{tag} {rng.choice(['id', 'class'])}='{name}'>" + line.replace("&", "&amp;").replace("<", "&lt;").replace(" ", rng.choice([" ", "\n  "])) + f"</{tag}>")
            body += rng.sample(asides, rng.randint(0, 2))
        page = f"<body><header>Site</header>{rng.choice(asides)}<article>{''.join(body)}</article>{rng.choice(asides)}<footer>Foot</footer></body>"
        assert main_text(page) == "\n".join(lines), page


def pages(spark, rows):
    return spark.createDataFrame([(*row, "x", 1) for row in rows], "page_id long, url string, html string, digest string, start int").repartition(3)


def test_extraction_keeps_every_row(spark):
    got = extract_pages(pages(spark, [(1, "u", PAGE), (2, None, None), (None, "u", "<p>x"), (4, "v", "<div>" * 5000 + "deep")])).collect()
    assert len(got) == 4 and all(r.n_chars == len(r.text) for r in got)
    assert extract_pages(pages(spark, [])).count() == 0


def test_archives_round_trip(spark):
    long, other = "é" * 600, "<p>" + "word " * 400
    rows = [(1, "http://a.example/x", long), (2, "http://a.example/x", long), (3, "https://b.example:8080/?q=1#top", long), (4, None, "short"), (5, "bad url [", "short"),
            (6, "http://c.example/\tx y", None), (7, "http://c.example/", other), (None, "http://d.example/", other)]
    got = {r.page_id: r for r in archive_pages(pages(spark, rows)).collect()}
    assert set(got) == set(range(1, 8))
    for i, _, html in rows[:-1]:
        payload = (html or "").encode()
        newest = 3 if html == long else i
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (got[i].record_type, got[i].refers_to) == (("response", None) if newest == i else ("revisit", newest))
    assert archive_pages(pages(spark, [])).count() == 0


def test_keys_sort_a_domain_together():
    assert url_key("https://user@www.Example.com:81/a?b#c") == "com,example,www:81)/a?b"
