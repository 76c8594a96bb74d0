"""Tests for main text extraction. All pages in this file are synthetic."""

from firmtrace.llm.html_extraction import extract_main_text
from tests.llm.support import prose, with_conflicting_columns
from tests.support import make_df, collect_sorted


def run_extraction(spark, rows) -> list[tuple]:
    pages_df = with_conflicting_columns(
        make_df(spark, "page_id long, url string, html string", rows)
    )
    return collect_sorted(extract_main_text(pages_df), "page_id", "text")


def test_learns_per_site_template_without_semantic_markup(spark):
    slogan = prose(-1, 12)
    notice = prose(-2, 70)
    repeated_text = prose(-3, 8)
    rows, expected = [], []
    for page_id in range(40):
        blocks = [
            prose(100 + page_id, 5),
            prose(200 + page_id, 30),
            repeated_text,
            prose(300 + page_id, 20),
        ]
        article = f"<h2>{blocks[0]}</h2><p>{blocks[1]}<p>{blocks[2]}<div>{slogan}</div><p>{blocks[3]}"
        html = f"<div>{slogan}</div><div>{article}</div><div>{prose(page_id % 2, 15)}</div><div>{notice}</div>"
        rows.append(
            (page_id, f"http{'s' * (page_id % 2)}://Site.example:80/{page_id}", html)
        )
        expected.append((page_id, "\n".join(blocks)))
    rows.append((40, "http://other.example/", f"<div>{slogan}</div>"))
    assert run_extraction(spark, rows) == [*expected, (40, slogan)]


def test_excludes_page_specific_text_outside_title_subtree(spark):
    templates = [
        "<div class=c1>{menu}</div><div class=c2>{story}</div><div class=c3><p>{comment}</div>",
        "<table><tr><td>{menu}<tr><td>{story}<tr><td>{comment}</table>",
        "<article>{story}<p class=x>{menu}</article><div>{comment} {comment} {comment}</div>",
    ]
    rows, expected = [], []
    for page_id in range(30):
        title = prose(page_id, 4)
        text = prose(100 + page_id, 40)
        parts = {
            "menu": prose(-1, 9),
            "story": f"<h1>{title}</h1><p>{text}",
            "comment": prose(200 + page_id, 25),
        }
        rows.append(
            (
                page_id,
                f"http://site{page_id % 3}.example",
                templates[page_id % 3].format(**parts),
            )
        )
        expected.append((page_id, f"{title}\n{text}"))
    assert run_extraction(spark, rows) == expected


def test_single_page_sites_fall_back_to_markup_and_link_heuristics(spark):
    article, noise = (
        "<h1>Title</h1><p>A &amp; <b>b</b>old\n &#x263A; <a href=x>link</a><br><p>Two",
        prose(1, 60),
    )
    pages = [
        f"<title>t</title><nav>{noise}</nav><article>{article}</article><footer>{noise}</footer>",
        f"<script>'</p>'</script><style>p{{}}</style><div class=has-sidebar>{article}</div><div id=adSlot>{noise}</div>",
        f"<form><div><a href=x>{noise}</a></div><div>{article}<button>Go</button><span hidden>x</span></div></form>",
        f"<main>{article}<section id=comments><article>{noise}</article></section><form>Name</form></main><div>x</div>",
        f"<header><h1>Site</h1></header><div class=post>{article}</div><div>{prose(2, 2)}</div><![odd]><!-- {noise} -->",
    ]
    rows = [
        (page_id, f"http://site{page_id}.example", html)
        for page_id, html in enumerate(pages)
    ]
    assert run_extraction(spark, rows) == [
        (page_id, "Title\nA & bold ☺ link\nTwo") for page_id in range(len(pages))
    ]


def test_removes_boilerplate_in_inline_and_custom_elements_without_splitting_text(
    spark,
):
    noise = prose(1, 60)
    bodies = [
        f"<p>One <span class='inline-ad'>{noise}</span>two<p>Three",
        f"<p>One two<ins class=sponsored>{noise}<p>Three",
        f"<p>One two<span hidden>{noise}<p>Three",
        f"<p>One two</p><cookie-banner><p>{noise}</p></cookie-banner><p>Three",
        f"<p>One two</p><x-box role=dialog>{noise}</x-box><video>{noise}</video><p>Three",
        "<p>One <relative-time>two</relative-time><pre><span class=comment>Three</span></pre>",
        "<p>One <span class=css-1ad7f>two</span><h2><span id=Advertising>Three</span></h2>",
    ]
    pages = [f"<article><h1>Title</h1>{body}</article>" for body in bodies]
    pages.append(
        f"<sidebar-layout><h1>Title</h1><p>One two<p>Three</sidebar-layout><footer>{noise}</footer>"
    )
    rows = [
        (page_id, f"http://site{page_id}.example", html)
        for page_id, html in enumerate(pages)
    ]
    assert run_extraction(spark, rows) == [
        (page_id, "Title\nOne two\nThree") for page_id in range(len(pages))
    ]


def test_generated_ids_and_classes_are_not_treated_as_boilerplate(spark):
    article = "<h1>Title</h1><p id=3ad9>One<div class='css-7ad x-ad4f'>Two</div>"
    article += "<div id=ad1>Buy</div><div id=ad-300x250>Buy</div>"
    assert run_extraction(
        spark, [(1, "http://site.example", f"<article>{article}</article>")]
    ) == [(1, "Title\nOne\nTwo")]


def test_handles_edge_case_rows(spark):
    long_text = prose(1, 300_000)
    url = "http://site.example"
    rows = [
        (1, url, None),
        (2, None, ""),
        (None, None, "bare text"),
        *[(3, url, "<p>same</p>")] * 6,
    ]
    rows += [
        (4, "deep.example", "<div>" * 5_000 + "bottom"),
        (5, "long.example", f"</div><p>{long_text}"),
    ]
    expected = [
        (None, "bare text"),
        (1, ""),
        (2, ""),
        *[(3, "same")] * 6,
        (4, "bottom"),
        (5, long_text),
    ]
    assert run_extraction(spark, rows) == expected
    assert run_extraction(spark, []) == []
