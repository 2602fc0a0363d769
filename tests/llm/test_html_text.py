"""Tests that the full article is extracted, without boilerplate, from a range of HTML layouts."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_rows
from tests.llm.prose import generate_text
from wardlens.llm.html_text import composite_density, extract_main_text, main_text

LINES = [
    "The headline",
    generate_text(1, 60),
    "Short.",
    generate_text(2, 30),
    generate_text(3, 45),
]
H1 = f"<h1>{LINES[0]}</h1>"
PARAGRAPHS = [f"<p>{line}</p>" for line in LINES[1:]]
BODY = "".join(PARAGRAPHS)
MENU = (
    "<ul>"
    + "".join(f"<li><a href='/{n}'>{generate_text(n, 3)}</a>" for n in range(12))
    + "</ul>"
)
NOTE = generate_text(4, 25)
COMMENTS = "".join(
    f"<div><b>reader</b><p>{generate_text(n, 70)}</p></div>" for n in range(10, 20)
)

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1>{NOTE}</header><nav>{MENU}</nav><main><article><header>{H1}
        </header>{BODY}<footer>{NOTE}</footer></article><section>{COMMENTS}</section></main>
        <aside>{NOTE}</aside><footer>{NOTE}</footer>""",
    "named": f"""<div id=cookieBar>{NOTE}</div><div class='page has-sidebar'><div class=post>{H1}
        {PARAGRAPHS[0]}<div class=ad-slot>{NOTE}</div>{"".join(PARAGRAPHS[1:])}</div><div id=comments>{COMMENTS}</div>
        <div class=sidebar><p>{NOTE}<p>{NOTE}</div></div>""",
    "unnamed": f"""<div>{MENU}</div><div>{NOTE}</div><div><div>{H1}{BODY}<div>{MENU}</div></div>
        <div><p>{NOTE}</p>{MENU}</div></div><div>{COMMENTS}</div><div>{NOTE}</div>""",
    "table": f"<table><tr><td>{MENU}<td>{H1}{BODY}<td>{NOTE}<tr><td>{NOTE}</table>",
    "line breaks": f"<div>{MENU}</div><div>{'<br><br>'.join(LINES)}</div><div>{NOTE}</div>",
    "sections": f"<div>{H1}<div>{PARAGRAPHS[0]}{PARAGRAPHS[1]}</div><div>{PARAGRAPHS[2]}{PARAGRAPHS[3]}</div></div><div>{NOTE}</div>",
    "split": f"""{H1}<div class=text>{PARAGRAPHS[0]}{PARAGRAPHS[1]}{PARAGRAPHS[2]}</div><div>{MENU}</div>
        <div class=text>{PARAGRAPHS[3]}</div><div>Imprint</div>""",
    "in a form": f"<form><div>{MENU}</div><div>{H1}{BODY}</div></form><form>{NOTE}</form>",
    "short section": f"""<nav>{MENU}</nav><div><section><h2>{LINES[0]}</h2>{"".join(PARAGRAPHS[:3])}
        </section><section>{PARAGRAPHS[3]}</section></div>""",
    "site name": f"""<div id=header><h1>Site</h1><p>{NOTE} {NOTE}</div>
        <div class=x9ad2f><h2>{LINES[0]}</h2>{BODY}</div><div class=ad2>{NOTE}</div>""",
    "unlike parts": f"""<main><header>{H1}</header><div class=lead>{PARAGRAPHS[0]}</div><div class=body>
        {PARAGRAPHS[1]}{PARAGRAPHS[2]}</div>{PARAGRAPHS[3]}</main><div class=end>{NOTE}</div>""",
    "flat": f"<div>{MENU}</div>{H1}{BODY}",
    "unclosed": f"<article>{H1}{''.join(f'<p><b>{line}<br>' for line in LINES[1:])}<footer>{NOTE}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    head = "<!DOCTYPE html><title>Site</title><style>p{}</style><script>x='</p><p>y'</script>"
    assert main_text(f"{head}<body>{LAYOUTS[layout]}").split("\n") == LINES


@pytest.mark.parametrize(
    "layout",
    [
        "<div class=lead>{lead}</div><div class=body>{body}</div>{menu}<p>{closing}</p>",
        "<section><p>{lead}</section><div><div>{body}</div>{menu}</div><div>{closing}</div>",
        "{lead}<div class=body>{body}</div>{menu}<i>{closing}</i>",
    ],
)
def test_keeps_dense_neighbors_of_densest_block_regardless_of_markup(layout):
    lead, *middle, closing = [generate_text(n, 40) for n in range(12)]
    body = "".join(f"<p>{line}</p>" for line in middle)
    content = layout.format(lead=lead, body=body, menu=MENU, closing=closing)
    html = f"<main><header>{H1}</header>{content}</main><p>{NOTE}</p>"
    assert main_text(html).split("\n") == [LINES[0], lead, *middle, closing]


def test_handles_entities_whitespace_and_inline_markup():
    html = """<article><p> caf&eacute;&nbsp;&amp;\n\t&#x1F600; <i>un</i>done &lt;b&gt;<!-- no -->
        </p><p><a href=x>All link</a></p><ul><li>one<li>two</ul><p hidden>no</p>tail</article>"""
    assert main_text(html) == "café & 😀 undone <b>\nAll link\none\ntwo\ntail"


def test_composite_density_matches_manual_calculation():
    base = math.log(100 / 80 * 20 + 0.25 * 100 + math.e)
    assert composite_density(100, 4, 20, 2, 0.25) == pytest.approx(
        25 * math.log(5 * 2, base)
    )
    assert composite_density(100, 4, 100, 4, 0.25) == 0


def test_deeply_nested_and_long_pages_are_not_truncated():
    assert main_text("<div>" * 50_000 + "deep" + "</i>" * 50_000) == "deep"
    assert main_text("<p>line</p>" * 50_000) == "\n".join(["line"] * 50_000)
    assert main_text("a &#" + "9" * 5_000 + "; b") == "a \N{REPLACEMENT CHARACTER} b"


MARKUP_FRAGMENTS = "< > </ <! <![ <!-- & &# x <p> </p> <a> </a> <h1> <div> </div> <td> <article> <main>"


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.sampled_from([*MARKUP_FRAGMENTS.split(), " "]), max_size=30))
def test_malformed_markup_yields_normalized_text(fragments):
    lines = main_text("".join(fragments)).splitlines()
    assert all(line and line == " ".join(line.split()) for line in lines)


def test_edge_case_rows(table, cluttered):
    schema = "page_id long, html string, text int"
    rows = [
        (1, None, 0),
        (2, "", 0),
        (3, "<nav>menu</nav>", 0),
        *[(None, "plain 😀", 0)] * 2,
    ]
    result = extract_main_text(cluttered(table(schema, *rows)))
    expected = [(1, "", 0), (2, "", 0), (3, "", 0), *[(None, "plain 😀", 7)] * 2]
    assert_rows(result.select("page_id", "text", "n_chars"), expected)
    assert extract_main_text(table(schema)).isEmpty()
