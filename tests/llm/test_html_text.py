"""Main text of small pages made for the test."""

import pytest

from matchday.llm.html_text import extract_pages, main_text

LONG = "The visitors had most of the ball but the home side took both of its chances before the break."

PAGES = [
    (None, ""),
    ("", ""),
    ("<nav>Home</nav><script>var a = '<p>';</script>", ""),
    (f"<title>T</title><nav>Menu</nav><article><h1>Cup &amp; final</h1><p>{LONG}\n  <b>More</b>&nbsp;text<br>next<p>Short.</article>"
     f"<footer>&copy; {LONG}</footer>", f"Cup & final\n{LONG} More text next\nShort."),
    (f"<body><header>Site</header><div class='side-bar sidebar'>{LONG}</div><div id=x><p>{LONG}</p><div>Ok.</div></div>"
     f"<div class=comments><p>{LONG}</p></div>", f"{LONG}\nOk."),
    (f"<main><header><h1>Title</h1></header><p><b>{LONG}<br><p>Two<form>Mail <input></form></main><aside>{LONG}</aside>", f"Title\n{LONG}\nTwo"),
    (f"<article><p>{LONG}<div class='ad'>Buy &lt;now&gt;</div>end", f"{LONG}\nend"),
    ("plain text only", "plain text only"),
    (f"<article><p>{LONG}</article><article>{f'<p>{LONG}' * 15}</article>", "\n".join([LONG] * 16)),
    (f"<h1>Cup final</h1><div>{f'<p>{LONG}' * 9}</div><section><p>{LONG}</section>", "\n".join(["Cup final", *[LONG] * 10])),
    (f"<h1>Cup final</h1><article><p>{LONG}</article>", f"Cup final\n{LONG}"),
    (f"<article><header class='entry-header'><h1>Cup final</h1></header><p>{LONG}</article>", f"Cup final\n{LONG}"),
    (f"<div class='wrapper has-sidebar'><article><p>{LONG}</article></div>", LONG),
    (f"<div id='page' class='header-fixed'><article><p>{LONG}</article></div>", LONG),
    (f"<form action='/'><nav>Menu</nav><article><p>{LONG}</article></form>", LONG),
    (f"<div class='sidebar'><p>{LONG}<p>{LONG}</div><div class='sidebar'>{LONG}</div>", f"{LONG}\n{LONG}"),
    (f"<div class='article-header'><h1>Cup final</h1></div><div><p>{LONG}</div>", f"Cup final\n{LONG}"),
    (f"<article><p>{LONG}<section class='social-history'><p>{LONG}</section></article>", f"{LONG}\n{LONG}"),
    (f"<div><ul>{'<li><a href=/a>Tables</a></li>' * 12}</ul></div><div>{f'<p>{LONG}' * 5}</div>", "\n".join([LONG] * 5)),
    (f"<div>{f'<p>{LONG}' * 2}<p><a href=/b>The table after this match</a><p>{LONG}</div>", f"{LONG}\n{LONG}\nThe table after this match\n{LONG}"),
    (f"<article><p>{LONG}</article><div id='comments'>{f'<p>{LONG}' * 9}</div>", LONG),
]


@pytest.mark.parametrize("html, text", PAGES)
def test_main_text(html, text):
    assert main_text(html) == text


def test_every_page_gives_a_row(spark):
    frame = spark.createDataFrame([(i, None, h, "x") for i, (h, _) in enumerate(PAGES)], "page_id long, url string, html string, text string")
    found = {r.page_id: (r.text, r.n_chars) for r in extract_pages(frame).collect()}
    assert found == {i: (t, len(t)) for i, (_, t) in enumerate(PAGES)}
    assert extract_pages(frame.where("1 = 0")).count() == 0
