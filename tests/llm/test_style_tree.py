"""Tests for main text extraction on sites with known article text. All pages and hosts are synthetic."""

import html
import math
import random
import re
import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from lakewright.llm import style_tree
from lakewright.llm.page_outline import Outline
from lakewright.llm.queries import page_main_texts
from lakewright.session import create_small_df
from tests.llm.support import sentences
from tests.support import assert_rows, read_records

COOKIE_NOTICE = (
    "We and our partners store data on your device. Read our terms before you go on. "
    * 12
)

# Templates where semantic markup, link density or headline position identifies the article from a single page.
TEMPLATES_WITH_HINTS = {
    "semantic": "<header><h1>Site</h1>{other}</header><nav>{links}</nav><main><article><header><h1>{title}</h1>"
    "</header>{paragraphs}<div class='ad-slot'>{other}</div><footer>{other}</footer></article>"
    "<section id=comments><article><p>{long}</p></article></section></main>"
    "<aside><p>{long}</p></aside><form><label>{other}</label><input></form>",
    "named": "<div class='page has-sidebar'><div id=topMenu>{links}</div><div class=cookie-bar>{notice}</div>"
    "<div class=post><h1><a href=/>{title}</a></h1><div class=text>{paragraphs}</div></div>"
    "<div class=sidebar><p>{long}</p></div></div>",
    "nameless": "<div>{links}</div><div>{other}</div><div><h1>{title}</h1>{paragraphs}<ul><li>{links}</ul></div>"
    "<div><div><p>{other}</p></div><div><p>{other}</p></div></div><div>{other}</div>",
    "obscure": "<div class=q7><div class=k1>{links}</div><h1>{title}</h1><div class=k2>{other}</div><div class=k3>"
    "{paragraphs}<div class=k4>{other}</div></div><div class=k5><p>{other}</p></div></div>",
    "table": "<table><tr><td>{links}<tr><td>{links}<p>{other}<td><h1>{title}</h1>{paragraphs}<tr><td>{other}</table>",
    "form": "<form id=whole><nav>{links}</nav><div><h1>{title}</h1>{paragraphs}</div><footer>{other}</footer></form>",
    "unclosed": "<nav><ul><li>{links}<article><h1>{title}</h2>{paragraphs}</article><footer>{other}<a href='/cut",
    "misnamed": "<nav>{links}</nav><article class='post comments-open'><h1 class=header id=related-work>{title}</h1>"
    "{paragraphs}</article><aside>{long}</aside>",
    "teasers": "<article><h1>{title}</h1>{paragraphs}</article><aside><article><h1>{other}</h1></article></aside>",
    "blog": "<header><h1>Site</h1></header><div class=css-3ad5f><header class=entry-header><h1>{title}</h1></header>"
    "<div>{paragraphs}</div></div><ol class=comment-list><li><p>{long}</ol>",
    "discussed": "<div><div><h1>{title}</h1>{paragraphs}</div><div>"
    + "<p>{other}</p>" * 9
    + "</div></div>",
    "interrupted": "<div><h1>{title}</h1><div class=k1>{opening}</div><div class=k2>{other}</div>"
    "<div class=k3>{rest}</div><div class=k4><div><p>{other}</p></div><div><p>{other}</p></div></div></div>",
    "second level": "<div><h1>Site</h1></div><div><h2>{title}</h2><div class=k1>{paragraphs}</div></div>",
    "sections": "<div>{links}</div><div><h1>{title}</h1>{sections}</div><div>{other}</div>",
    "boxes": "<div>{links}</div><div><h1>{title}</h1>{boxes}</div><div>{other}</div>",
}
# Templates with prose boilerplate that is longer than the article or nested in it. Detection requires comparing pages.
TEMPLATES_WITHOUT_HINTS = {
    "beside": "<div><p>{notice}</p></div><div><h2>{title}</h2>{paragraphs}</div>",
    "inside": "<article><h1>{title}</h1><p class=k1>{notice}</p>{paragraphs}<div><p>{notice}</p></div></article>",
}


def _page(template: str, seed: int, article_seed: int | None = None) -> tuple[str, str]:
    article_seed = seed if article_seed is None else article_seed
    title, *rest = sentences(
        article_seed, 1 + 3 * random.Random(article_seed).randint(2, 5)
    )
    paragraphs = [" ".join(rest[start : start + 3]) for start in range(0, len(rest), 3)]
    filler, *long_filler = sentences(seed + 5000, 30)
    wrappers = {
        "paragraphs": "<p>{}</p>",
        "sections": "<section><p>{}</p></section>",
        "boxes": "<div>{}</div>",
    }
    parts = {
        name: "\n".join(map(wrapper.format, paragraphs))
        for name, wrapper in wrappers.items()
    }
    opening, _, rest = parts["paragraphs"].partition("\n")
    parts |= {"opening": opening, "rest": rest}
    links = " | ".join(
        f"<a href='/{word}'>{word}</a>" for word in long_filler[0].split()
    )
    body = template.format(
        title=title,
        other=filler,
        long=" ".join(long_filler),
        links=links,
        notice=COOKIE_NOTICE,
        **parts,
    )
    head = f"<head><title>{title}</title><style>p{{}}</style><script>x = '<p>'</script></head>"
    return f"<!DOCTYPE html><html>{head}<body>{body}", " ".join([title, *paragraphs])


def _create_pages_df(spark, rows):
    return create_small_df(
        spark, rows, "url string, html string, wanted string"
    ).repartition(3)


def _assert_extracted(spark, rows):
    result_df = style_tree.extract_main_text(
        _create_pages_df(spark, rows), pages_per_task=100
    )
    assert_rows(
        result_df.select("url", "text"), [(url, expected) for url, _, expected in rows]
    )


def test_extracts_full_articles_across_templates(spark):
    sites = [
        (name, template, 12)
        for name, template in (TEMPLATES_WITH_HINTS | TEMPLATES_WITHOUT_HINTS).items()
    ]
    sites += [
        (f"{count}.{name}", template, count)
        for name, template in TEMPLATES_WITH_HINTS.items()
        for count in (1, 2)
    ]
    rows = [
        (f"https://{name}.test/{seed}", *_page(template, seed))
        for name, template, count in sites
        for seed in range(count)
    ]
    _assert_extracted(spark, rows)


def test_duplicate_articles_are_not_treated_as_boilerplate(spark, as_if_large):
    rows = [
        (
            f"http://hot.test/{seed}",
            *_page(TEMPLATES_WITH_HINTS["nameless"], seed, min(seed, 3)),
        )
        for seed in range(400)
    ]
    rows += [
        (f"http://mirror.test/{seed}", *_page(TEMPLATES_WITH_HINTS["obscure"], seed, 1))
        for seed in range(30)
    ]
    _assert_extracted(spark, rows)


def test_entropies_match_reference_formulas(spark):
    bodies = [
        "<p>Same. One</p>",
        "<p>Same. Two</p>",
        "<p>Same. Three</p><ul><li>x</ul>",
        "<p>Four <a href=/>x</a></p>",
    ]
    pages_df = _create_pages_df(
        spark, [("http://a.test", body, None) for body in bodies]
    )
    tree = {
        row.node: row
        for row in style_tree.merge_outlines(
            style_tree.outline_pages(pages_df)
        ).collect()
    }
    body, paragraph = (
        tree[outline_node.node] for outline_node in Outline("a.test", bodies[0]).nodes
    )
    assert (body.pages, body.styles) == (4, 2)
    assert body.presentation == pytest.approx(
        -sum(p * math.log(p, 6) for p in (0.75, 0.25))
    )
    assert paragraph.content == pytest.approx(
        (1 - 3 / 7 * math.log(3, 6)) * (1 - 2 / 35)
    )
    assert (paragraph.presentation, paragraph.chars, body.held_chars) == (
        0,
        35 / 4,
        36 / 4,
    )


def _extract_article_text(page: str | None) -> str:
    article = re.search(
        "<article>(.*)</article>", page or "<article></article>", re.DOTALL
    )[1]
    return " ".join(
        html.unescape(re.sub("<[^>]*>", " ", article.replace("<b>", ""))).split()
    )


def test_report_contains_article_text_of_sample_pages(spark, tables):
    pages = [
        (row["page_id"], row["url"], _extract_article_text(row["html"]))
        for row in read_records(tables, "pages")
    ]
    assert_rows(
        page_main_texts(spark, tables), [(*page, len(page[2])) for page in pages]
    )


def test_extracts_sample_articles_without_semantic_tags(spark, small):
    def mask_semantic_tags(page: str) -> str:
        return re.sub(r'<(/?)(?:nav|article|footer|div class="ad")>', r"<\1div>", page)

    pages = read_records(small, "pages")
    _assert_extracted(
        spark,
        [
            (
                row["url"],
                mask_semantic_tags(row["html"]),
                _extract_article_text(row["html"]),
            )
            for row in pages
        ],
    )


def test_handles_edge_case_rows(spark):
    long_text = " ".join(sentences(1, 20_000))
    cases = {
        None: "",
        "": "",
        "just text, 1 < 2": "just text, 1 < 2",
        "<p>a&amp;lt;b &#x1F642;&nbsp;\n<b>bo</b>ld<br>next<!-- <p>no --></p><p> </p><p>end": "a&lt;b 🙂 bold next end",
        "<nav><a href=/>Home</a></nav><footer>All rights reserved.</footer>": "",
        "<p>seen</p><p hidden>unseen</p><p style='display: none'>unseen</p><script>never closed <p>x": "seen",
        "<article><p>Two<table><tr><td>1<td><a href=/>2</a></table><ul><li>a<li>b</ul></article>": "Two 1 2 a b",
        "<div>" * 3000 + "deep": "deep",
        f"<p>{long_text}</p>": long_text,
    }
    rows = [
        (url, *case) for case in cases.items() for url in (None, None, "no address")
    ]
    pages_df = _create_pages_df(spark, rows).selectExpr(
        "*", "1 AS text", "2 AS layout", "3 AS kept", "4 AS page", "5 AS `a.b`"
    )
    result_df = style_tree.extract_main_text(pages_df)
    assert result_df.columns == [
        "url",
        "wanted",
        "text",
        "layout",
        "kept",
        "page",
        "a.b",
    ]
    assert_rows(
        result_df, [(url, expected, expected, 2, 3, 4, 5) for url, _, expected in rows]
    )
    assert style_tree.extract_main_text(_create_pages_df(spark, [])).collect() == []


_TAGS = "p div li td tr h1 b a nav form span br".split()
_MARKUP = [
    *(f"<{tag}>" for tag in _TAGS),
    *(f"</{tag}>" for tag in _TAGS),
    "<span class=ad>",
    "x",
    "y ",
    "&amp;",
]


@given(st.lists(st.sampled_from(_MARKUP), max_size=40))
def test_arbitrary_nesting_preserves_all_text_in_order(fragments):
    blocks = Outline("a.test", "".join(fragments)).blocks
    expected = html.unescape(
        "".join(fragment for fragment in fragments if not fragment.startswith("<"))
    )
    assert "".join(text for _, text in blocks).replace(" ", "") == expected.replace(
        " ", ""
    )


@pytest.mark.parametrize(
    "piece", ["<a ", '<p x="', "<!--", "<div>", "</b>", "<", "<p class='aaaaaaaa"]
)
def test_parses_malformed_html_in_linear_time(piece):
    start_time = time.process_time()
    Outline("a.test", piece * 50_000)
    assert time.process_time() - start_time < 5


@pytest.mark.parametrize(
    "widget",
    [
        "<button>Share",
        "<button>Like<button>Share</button>",
        "<select><option>Newest<option>Oldest",
        "<video src=a.mp4><div>No player</div>Sorry",
        "<svg><svg><text>1</text></svg><svg/><text>2</text></svg>",
        "<template><template>Row</template><p>Table</p></template>",
        "<textarea></div>Your comment</textarea>",
        '<span class="ad"><span>Buy</span> now</span>',
    ],
)
def test_excludes_nested_and_unclosed_widgets_but_keeps_surrounding_text(widget):
    outline = Outline("example.test", f"<p>Before</p><div>{widget}</div><p>After</p>")
    assert [
        text
        for index, text in outline.blocks
        if outline.nodes[index].role != "furniture"
    ] == ["Before", "After"]
