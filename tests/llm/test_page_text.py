"""Main text of page shapes that are common on the web; all pages are made up for these tests."""

import pytest

from clickframe.llm.page_text import extract_text, main_text

STORY = "It is one of the things that we have to do. " * 8
SHOWN = STORY.strip()


@pytest.mark.parametrize("page,text", [
    ("<main><article><h1>Title</h1><p>{}</p></article><section class='related'><article class='card'><h3>Other</h3><p>{}</p>"
     "</article></section></main>", "Title\n\n{}"),
    ("<main><h1>Title</h1><p>{}</p><div class='sidebar'><p>{}</p></div><div class='newsletter'><h3>Join</h3><p>Get it.</p></div>"
     "</main>", "Title\n\n{}"),
    ("<article><p>{}</p></article><div class='comments-area'><article class='comment-body'><p>{}</p></article></div>", "{}"),
    ("<article><p>{}</p><div class='ad-banner'><p>Buy this now.</p></div><p>End.</p></article>", "{}\n\nEnd."),
    ("<article><h2>Top</h2><div id='ad-1'>{}</div><p>{}</p><section id='related-work'><h2>Related work</h2><p>Yes.</p></section>"
     "</article>", "Top\n\n{}\n\nRelated work\n\nYes."),
    ("<div class='site has-sidebar'><div class='post'><p>{}</p></div><aside><p>{}</p></aside></div>", "{}"),
    ("<article><p>{}</p></article><article><h3><a href=x>More</a></h3><p>A short teaser.</p></article>", "{}"),
    ("<main><h1>Title</h1><article><p>{}</p></article></main><div>Imprint</div>", "Title\n\n{}"),
])
def test_only_the_article_is_kept(page, text):
    assert main_text(page.replace("{}", STORY)) == text.replace("{}", SHOWN)


def test_short_pages_and_other_languages_are_kept():
    short = "<ul><li><a href=a>Home</a></li></ul><h1>A cat sat on the mat</h1><p>The dog looked at it.</p><p>So it went.</p>"
    assert main_text(short) == "A cat sat on the mat\n\nThe dog looked at it.\n\nSo it went."
    chinese = "今天天气很好，我们去公园散步，看见许多人在湖边钓鱼。" * 4
    page = f"<div><a href=a>首页</a></div><h1>公园</h1><p>{chinese}</p><p>完。</p><footer>版权</footer>"
    assert main_text(page) == f"公园\n\n{chinese}\n\n完。"
    finnish = "Tänään sää oli kaunis ja lapset leikkivät puistossa koko pitkän iltapäivän ajan. " * 4
    assert main_text(f"<div><a href=a>Etusivu</a></div><p>{finnish}</p>") == finnish.strip()


def test_every_page_gets_a_row(spark):
    rows = [(1, "u", f"<article>{STORY}</article>", "x"), (2, None, None, "x"), (3, "u", "", "x"), (3, "u", "<p", "x"),
            (4, "u", "<article>ä&amp;ö</article>", "x"), (5, "u", f"<article>{'<p>' + STORY}" * 3000, "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = sorted(map(tuple, extract_text(pages).collect()), key=lambda r: (r[0], r[2]))
    assert found[:5] == [(1, "u", SHOWN, len(SHOWN)), (2, None, "", 0), (3, "u", "", 0), (3, "u", "", 0), (4, "u", "ä&ö", 3)]
    assert found[5][3] == 3000 * (len(SHOWN) + 2) - 2 and extract_text(pages.limit(0)).count() == 0
