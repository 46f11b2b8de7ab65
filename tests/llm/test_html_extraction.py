import html
import random
import re
from functools import reduce

import pytest

from tests.llm.samples import collect_by_id, generate_prose, read_parquet_rows
from tillwise.llm import queries
from tillwise.llm.html_extraction import (
    extract_main_text,
    infer_wrappers,
    extract_page_text,
)
from tillwise.llm.html_tokens import TEXT, tokenize
from tillwise.llm.wrappers import GROUP, Pattern, generalise, build_page_pattern, prune
from tillwise.sources.small_tables import create_small_table

SCHEMA = "page_id long, url string, html string"


def build_wrapper(*pages: str) -> Pattern:
    return reduce(generalise, (build_page_pattern(*tokenize(page)) for page in pages))


def as_regex(pattern: Pattern) -> str:
    body = (
        f"{TEXT} "
        if pattern.label == TEXT
        else "".join(map(as_regex, pattern.children))
    )
    if pattern.label not in (TEXT, GROUP, "html"):
        body = f"{pattern.label} {body}/ "
    return f"(?:{body})" + ("", "?", "+", "*")[pattern.optional + 2 * pattern.repeated]


def unmarked_page(seed: int) -> tuple[str, str]:
    """Return a synthetic page whose tags and class names do not identify the article, and the expected article text."""
    rng = random.Random(seed)
    title = generate_prose(seed, 5)
    paragraphs = [
        generate_prose(100 * seed + n, rng.randint(3, 90))
        for n in range(rng.randint(1, 6))
    ]
    links = "".join(
        f'<a href="/{n}">{generate_prose(seed + n, 2)}</a> ' for n in range(8)
    )
    quote = [generate_prose(-seed, 12)] * (seed % 3 == 0)
    comments = "".join(
        f'<div class="q"><b>Ann</b><p>{generate_prose(rng.random(), 30)}</p></div>'
        for _ in range(seed % 9)
    )
    body = "".join(
        [
            *(f"<p>{text}" for text in paragraphs),
            *(f"<blockquote>{text}</blockquote>" for text in quote),
        ]
    )
    page = f"""<div class="a1">{links}</div><div class="b">{generate_prose(seed % 4, 12)}</div>
        <div class="c"><h1>{title}</h1><div class="d">{body}</div><div class="e">Tell your friends</div></div>
        <div class="f">{comments}</div><div class="g"><p>{generate_prose(0, 250)}</p></div>"""
    return page, " ".join([title, *paragraphs, *quote])


def test_mismatches_become_optional_and_repeated_groups():
    first_page = "<h1>A</h1><dl><dt>a<dd>b</dl><p>x"
    second_page = "<h1>B</h1><h2>sub</h2><dl><dt>c<dd>d<dt>e<dd>f</dl><p>y<p>z"
    assert (
        str(build_wrapper(first_page, second_page))
        == "html[h1[#text] h2[#text]? dl[(dt[#text] dd[#text])+] p[#text]+]"
    )


def test_wrapper_matches_all_training_pages():
    fragments = [
        "<p>x</p>",
        "<p>x</p>",
        "<h2>x</h2>",
        "<ul><li>x<li>x</ul>",
        "<div><p>x</p></div>",
        "<div>x</div>",
    ]
    for seed in range(40):
        rng = random.Random(seed)
        pages = ["".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(4)]
        regex = re.compile(as_regex(build_wrapper(*pages)))
        assert all(
            regex.fullmatch("".join(f"{token} " for token in tokenize(page)[0]))
            for page in pages
        )


@pytest.mark.parametrize("session", ["spark", "scaled_out"])
def test_host_wrapper_extracts_article_when_single_page_extraction_fails(
    request, session
):
    pages, articles = zip(*map(unmarked_page, range(1, 40)))
    rows = [(i, f"https://Site.example:80/{i}", page) for i, page in enumerate(pages)]
    actual = collect_by_id(
        extract_main_text(
            create_small_table(request.getfixturevalue(session), rows, SCHEMA)
        ),
        "page_id",
    )
    assert tuple(actual[i]["text"] for i in range(len(pages))) == articles
    assert not any(
        extract_page_text(page) == article for page, article in zip(pages, articles)
    )


def test_wrappers_are_independent_of_partitioning(spark):
    pages = create_small_table(
        spark,
        [(n, f"http://h{n % 2}.example/", unmarked_page(n)[0]) for n in range(30)],
        SCHEMA,
    )
    assert collect_by_id(infer_wrappers(pages.coalesce(1)), "host") == collect_by_id(
        infer_wrappers(pages.repartition(5)), "host"
    )


def test_extracts_elements_pruned_from_wrapper():
    pages = [
        f"<article><p>{generate_prose(seed, 9)}</p></article>" for seed in range(5)
    ]
    rare_page = "<article><p>first</p><pre>rare</pre></article>"
    wrapper = prune(build_wrapper(*pages, rare_page), max_parts=4)
    assert (
        "pre" not in str(wrapper)
        and extract_page_text(rare_page, wrapper) == "first rare"
    )


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("just  text &amp; 1 < 2", "just text & 1 < 2"),
        (
            "<p>un<b>bro</b>ken<br>line&nbsp;&#x1F642; &lt;i&gt;</p><p><a href=x>link</a>",
            "unbroken line 🙂 <i> link",
        ),
        (
            '<P title="a>b">x</P><script>"</p>"</script><!-- <p>no</p> --><style>p{}</style><p>y<!-- open',
            "x y",
        ),
        (
            "<header><h1>Site</h1><p>motto</p></header><nav>menu</nav><footer>foot</footer>",
            "",
        ),
        (
            '<div class="sidebar-left"><div><h1>T</h1><p>inside</p></div><div id=sidebar><p>side</div></div>',
            "T inside",
        ),
        (
            "<form><main><h1>T</h1><p>inside</p><form><p>sign up</p></form></main></form>",
            "T inside",
        ),
        (
            "<article><header><h1>T</h1>by me</header><p>a<span class=ad>buy</span></p><aside>s</aside></article>",
            "T a",
        ),
        (
            "<article><p>a</p><div id=comments><article><p>a much longer remark</p></article></div></article>",
            "a",
        ),
        (
            "<article><h2 id=comments>H</h2><ul><li>1<li>2</ul><table><tr><td>3<td>4</table></article>",
            "H 1 2 3 4",
        ),
        (
            "<article><p>a</p><p hidden>b</p><ul><li><a href=x>more</a></ul></article>",
            "a",
        ),
        pytest.param("<div>" * 3000 + "deep", "deep", id="deep"),
        pytest.param(
            "<article>" + "<p>word</p><h2>x</h2>" * 20_000,
            " ".join(["word x"] * 20_000),
            id="long",
        ),
    ],
)
def test_extracts_text_from_single_page(page, expected):
    assert extract_page_text(page) == expected


def test_handles_nulls_and_duplicate_articles(spark):
    article = f"<div><h1>T</h1><p>{generate_prose(1, 60)}</div>"
    duplicates = [
        (i, "http://one.example/", f"<div>advert {i}</div>{article}") for i in range(6)
    ]
    rows = [
        *duplicates,
        (6, "http://one.example/", None),
        (7, None, "<p>né</p>"),
        (8, "not a url", ""),
    ]
    actual = collect_by_id(
        extract_main_text(create_small_table(spark, rows, SCHEMA)), "page_id"
    )
    assert [actual[i]["text"] for i in range(9)] == [
        f"T {generate_prose(1, 60)}"
    ] * 6 + ["", "né", ""]
    assert actual[7] == {"page_id": 7, "url": None, "text": "né", "n_chars": 2}


def test_query_returns_article_element_text(spark, medium_dir):
    actual = collect_by_id(queries.page_texts(spark, medium_dir), "page_id")
    for row in read_parquet_rows(medium_dir, "pages"):
        article = re.search("<article>(.*)</article>", row["html"], re.DOTALL)[1]
        assert actual[row["page_id"]]["text"] == " ".join(
            html.unescape(re.sub("<[^>]*>", " ", article)).split()
        )


def test_decodes_numeric_character_references_of_any_length():
    # Synthetic malformed input: numeric character references far longer than any code point.
    page = f"<p>a&#{'0' * 5000}66;c &#{'9' * 5000}; &#{'0' * 5000}; &#233;</p>"
    assert extract_page_text(page) == "aBc \ufffd \ufffd é"
