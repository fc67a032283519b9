import random
import re
from collections import Counter
from html import unescape

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import collect_sorted, make_df
from tests.rows import get_physical_plan
from tidegauge.llm.html_extraction import (
    STOP_WORDS,
    BlockRules,
    extract_main_text,
    html_extraction,
)

SCHEMA = "page_id long, html string, text string"
LONG_PARAGRAPH = (
    "The level of the river rose in the night, and it was over the wall by the morning. "
    * 3
).strip()
MEDIUM_PARAGRAPH = (
    "It is not the first time that this has happened to the town, as the records show."
)
NO_STOP_WORDS = "Lorem ipsum dolor sit amet consectetur adipiscing elit sed eiusmod tempor incididunt labore"
MENU = '<ul><li><a href="/">Home</a><li><a href="/news">News</a></ul>'
STORY = f"<h1>Flood</h1><p>{LONG_PARAGRAPH}</p><p>{LONG_PARAGRAPH}</p>"
TOLD = ["Flood", LONG_PARAGRAPH, LONG_PARAGRAPH]

PAGES = {
    None: [],
    "": [],
    f"<body>{MENU}<p>Contact": [],
    "<article><p>a&nbsp;&amp;\n <b>b</b>c&#233;&#x1F642;<br>d<br> <br>e &lt;p&gt;": [
        "a & bcé🙂 d",
        "e <p>",
    ],
    f'<title>{LONG_PARAGRAPH}</title><script>x="</p>"</script><style>p{{}}</style><!-- {LONG_PARAGRAPH} --><p>{LONG_PARAGRAPH}': [
        LONG_PARAGRAPH
    ],
    # Without semantic markup, short blocks are classified by their neighbours.
    f"<div>Sign in</div>{MENU}<h2>Flood</h2><p>{LONG_PARAGRAPH}<div>Why?</div><p>{LONG_PARAGRAPH}</p><div>{MEDIUM_PARAGRAPH}</div>{MENU}"
    f"<div>{MEDIUM_PARAGRAPH}</div><div>© 2025</div>": [
        "Flood",
        LONG_PARAGRAPH,
        "Why?",
        LONG_PARAGRAPH,
        MEDIUM_PARAGRAPH,
    ],
    f"<div><p>First.<p>{LONG_PARAGRAPH}<p>Last.</div><div><p>All rights reserved.</div>": [
        "First.",
        LONG_PARAGRAPH,
        "Last.",
    ],
    f"{MENU}<div>{NO_STOP_WORDS}</div>{MENU}<p>{LONG_PARAGRAPH}": [LONG_PARAGRAPH],
    f"{MENU}<div>{NO_STOP_WORDS}</div>{MENU}": [NO_STOP_WORDS],
    # Prose separated from the main content is dropped, even when it is not marked up as a notice or comment.
    f'<div class="a"><p>{LONG_PARAGRAPH}</div>{MENU}<div class="b"><h1>Flood</h1><p>{LONG_PARAGRAPH}<p>{LONG_PARAGRAPH}<ul><li>One<li>Two</ul></div>'
    + f'<div class="c"><div>Ann</div><p>{LONG_PARAGRAPH}</div>'
    * 5: ["Flood", LONG_PARAGRAPH, LONG_PARAGRAPH, "One", "Two"],
    f'<h1>Flood</h1><div class="a"><p>{MEDIUM_PARAGRAPH}</div><section><p>{LONG_PARAGRAPH}<p>{LONG_PARAGRAPH}</section>{MENU}<section><p>{LONG_PARAGRAPH}'
    f'</section><div class="b"><p>{LONG_PARAGRAPH}<p>{MEDIUM_PARAGRAPH}</div>': [
        "Flood",
        MEDIUM_PARAGRAPH,
        LONG_PARAGRAPH,
        LONG_PARAGRAPH,
        LONG_PARAGRAPH,
        LONG_PARAGRAPH,
        MEDIUM_PARAGRAPH,
    ],
    # Boilerplate is dropped even if it looks like prose; article blocks are kept even if they don't.
    f'<body class="sidebar"><header><h1>Site</h1></header><div id="cookieNotice">{LONG_PARAGRAPH}</div><main>'
    '<article class="has-comments"><header><h1>Flood</h1><p>By a reporter</header><p>Short.'
    f'<div class="ad">{LONG_PARAGRAPH}</div>'
    f"<p>{NO_STOP_WORDS}<form><p>{MEDIUM_PARAGRAPH}</form><p hidden>x<p>End.<h3>Read on</h3>{MENU}</article><div>{LONG_PARAGRAPH}</div>"
    f'<section class="comments"><article>{LONG_PARAGRAPH}</article></section></main><aside>{LONG_PARAGRAPH}</aside><footer>{LONG_PARAGRAPH}': [
        "Flood",
        "Short.",
        NO_STOP_WORDS,
        "End.",
    ],
    f"<form><article><p>{MEDIUM_PARAGRAPH}</article></form>": [MEDIUM_PARAGRAPH],
    f"<div><p>{LONG_PARAGRAPH}<p>{LONG_PARAGRAPH}</div><article><a href=x>Teaser</a> text</article>": [
        LONG_PARAGRAPH,
        LONG_PARAGRAPH,
    ],
    # Main content is kept regardless of its wrapper. A class or id that only resembles boilerplate drops no prose.
    f'{MENU}<div class="content-sidebar-wrap"><article>{STORY}</article><div class="sidebar">{LONG_PARAGRAPH}</div>': TOLD,
    f'{MENU}<div class="content-sidebar-wrap">{STORY}</div><div>{LONG_PARAGRAPH}</div>': TOLD,
    f'<article class="post comments-open">{STORY}</article><div id="comments">{f"<p>{LONG_PARAGRAPH}" * 9}': TOLD,
    f'<div class="sticky-header">{MENU}<article>{STORY}</article></div>': TOLD,
    f'<div class="ad-layout"><header>{MENU}<div>{STORY}</div><footer>{LONG_PARAGRAPH}': TOLD,
    f'<article>{STORY}<section id="related-work"><h2>Work</h2><p>{MEDIUM_PARAGRAPH}</section>': [
        *TOLD,
        "Work",
        MEDIUM_PARAGRAPH,
    ],
    f'<article>{STORY}<section id="related-reading"><h2>More</h2><p>{MEDIUM_PARAGRAPH}{MENU}</section>': TOLD,
    f"<form>{MENU}<div><p>{LONG_PARAGRAPH}<p>{LONG_PARAGRAPH}</div><footer>{LONG_PARAGRAPH}</footer></form>": [
        LONG_PARAGRAPH,
        LONG_PARAGRAPH,
    ],
    f'<article><p>{LONG_PARAGRAPH}</p><span class="ad">{MEDIUM_PARAGRAPH}</span><p>So <a class="promo">buy</a> far.': [
        LONG_PARAGRAPH,
        "So far.",
    ],
    f'<article>{STORY}</article><div id="kommentare">{f"<article><p>{LONG_PARAGRAPH}<p>{LONG_PARAGRAPH}<p>{LONG_PARAGRAPH}</article>" * 4}': TOLD,
    f"<article>{STORY}<article><p>{LONG_PARAGRAPH}</article></article>": TOLD,
    f'<div class="ad">{LONG_PARAGRAPH}</div><article></article><footer><p>{LONG_PARAGRAPH}<p>{LONG_PARAGRAPH}': [],
    f"</div></p><![bogus <{'<div>' * 5000}<p>{LONG_PARAGRAPH}<a <b": [LONG_PARAGRAPH],
    "<article>"
    + f"<p>{MEDIUM_PARAGRAPH}<p>So." * 20_000: [MEDIUM_PARAGRAPH, "So."] * 20_000,
}


def test_extracts_main_content_and_drops_boilerplate(spark, capsys):
    extracted = extract_main_text(
        make_df(spark, [(n, html, "old") for n, html in enumerate(PAGES)], SCHEMA)
    )
    actual = dict(
        zip(
            PAGES,
            (text for _, text in collect_sorted(extracted, "page_id", "text")),
            strict=True,
        )
    )
    assert [
        page_id
        for page_id, html in enumerate(PAGES)
        if actual[html] != "\n".join(PAGES[html])
    ] == []
    plan = get_physical_plan(extracted, capsys)
    assert "Exchange" not in plan and len(re.findall(r"\) ArrowEvalPython", plan)) == 1


@pytest.mark.parametrize(
    "disabled",
    [
        {},
        {"short_chars": 0},
        {"max_link_density": 1},
        {"few_stop_words": 0, "many_stop_words": 0},
    ],
)
def test_each_block_rule_applies_to_pages_with_semantic_markup(spark, disabled):
    parts = [STORY, "<p>Go to the top of the page</p>", f"<p>{NO_STOP_WORDS}</p>", ""]
    pages = make_df(
        spark, [(1, f"<article>{MENU.join(parts)}</article>", None)], SCHEMA
    )
    assert (
        extract_main_text(pages, rules=BlockRules(**disabled)).first().text
        == "\n".join(TOLD)
    ) == (not disabled)


def reference_classify_paragraphs(blocks):
    """Yield the texts kept by two-pass classification of sibling paragraphs, given as ``(text, is_link)`` tuples."""

    def classify_block(text, is_link):
        density = sum(
            word.strip(".,;:!?") in STOP_WORDS for word in text.lower().split()
        ) / len(text.split())
        if is_link or len(text) < 70:
            return "bad" if is_link else "short"
        return (
            "good"
            if density >= 0.18 and len(text) > 200
            else "near" if density >= 0.1 else "bare"
        )

    labels = [classify_block(*block) for block in blocks]
    best_label = next(
        (label for label in ("good", "near", "bare") if label in labels), None
    )
    for i, (text, _) in enumerate(blocks):
        sides = labels[i::-1], labels[i:]
        if best_label in (
            next((label for label in side if label in ("bad", best_label)), "bad")
            for side in sides
        ):
            yield text


def test_random_layouts_match_reference_implementation(spark):
    rng, pages, expected = random.Random(0), [], []
    wrappers = [
        "{}",
        "<div>{}</div>",
        '<form><div class="x">{}<p><a href=/>Up</a>',
        f"<nav>{MEDIUM_PARAGRAPH}</nav><div>{{}}",
    ]
    for page_id in range(400):
        texts = rng.choices(
            [LONG_PARAGRAPH, MEDIUM_PARAGRAPH, NO_STOP_WORDS, "Why?"],
            k=rng.randrange(12),
        )
        blocks = [(f"{text} {i}", rng.random() < 0.3) for i, text in enumerate(texts)]
        body = "".join(
            f"<p><a href=/>{text}</a></p>" if is_link else f"<p>{text}</p>"
            for text, is_link in blocks
        )
        pages.append((page_id, rng.choice(wrappers).format(body), None))
        expected.append((page_id, "\n".join(reference_classify_paragraphs(blocks))))
    assert (
        collect_sorted(
            extract_main_text(make_df(spark, pages, SCHEMA)), "page_id", "text"
        )
        == expected
    )


def test_job_extracts_articles_from_sample_pages(spark, data_dir):
    expected = []
    for page_id, url, html in collect_sorted(
        spark.read.parquet(f"{data_dir}/pages.parquet"), "page_id", "url", "html"
    ):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(unescape(re.sub("<br?>", " ", block)).split())
                    for block in blocks
                ),
            )
        )
        expected.append((page_id, url, text, len(text)))
    assert collect_sorted(html_extraction(spark, data_dir), "*") == expected


def test_extracts_articles_without_semantic_markup(spark, data_dir):
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    plain_html = F.regexp_replace(
        "html", "<(/?)(?:article|nav|footer|div)[^>]*>", "<$1div>"
    )
    expected, actual = (
        Counter(
            (page_id, block)
            for page_id, text in collect_sorted(df, "page_id", "text")
            for block in text.split("\n")
        )
        for df in (
            extract_main_text(pages),
            extract_main_text(pages.withColumn("html", plain_html)),
        )
    )

    def count_chars(blocks):
        return sum(len(text) for _, text in blocks.elements())

    assert count_chars(expected & actual) > 0.99 * count_chars(
        expected
    ) and count_chars(expected & actual) > 0.97 * count_chars(actual)


def test_preserves_duplicates_and_extra_columns_and_handles_empty_input(spark):
    extracted = extract_main_text(
        make_df(spark, [(None, LONG_PARAGRAPH, None)] * 2, SCHEMA)
    )
    assert (
        collect_sorted(extracted, "page_id", "blocks", "zone", "text")
        == [(None, "extra", "extra", LONG_PARAGRAPH)] * 2
    )
    assert extract_main_text(make_df(spark, [], SCHEMA)).count() == 0
