import random

from medallion.llm.page_text import extract_text, page_text


def test_blocks_lists_and_tables():
    page = """<!DOCTYPE html><title>T</title><style>p{}</style><script>var a="</p>";</script><h1>Head &amp; line</h1>
      <p>One <b>two
      three<p>Four<br>five<div>Div</div><ul><li>a<li>b<ol start=3><li>c</li><li>d</ol><li>e</ul>after
      <table><tr><th>Name<th>Qty<tr><td>Apple pie<td>3<tr><td colspan=2>All of it</table><pre>  x
    y</pre>"""
    assert page_text(page).split("\n") == [
        "Head & line", "", "One two three", "", "Four", "five", "", "Div", "", "- a", "- b", "  3. c", "  4. d", "- e", "",
        "after", "", "Name       Qty", "Apple pie  3", "All of it", "", "  x", "    y"]


def test_unseen_content():
    page = """<p>a<span hidden>b</span><span style="display: none">c<b>d</b></span><template>e</template>
      <span style="visibility:hidden">f<i style="visibility:visible">g</i></span><noscript>h</noscript><!-- i --></p>"""
    assert page_text(page) == "a g"


def test_only_blocks_end_lines():
    """Pages of nested blocks and inline elements against their text, written beside the markup."""
    rng = random.Random(7)
    for _ in range(200):
        markup, blocks = "", []
        for _ in range(rng.randint(1, 6)):
            tag, words, inside, open_tags = rng.choice(["p", "div", "h2", "section"]), [], "", []
            for k in range(rng.randint(1, 12)):
                if rng.random() < 0.4:
                    open_tags.append(rng.choice(["a", "b", "i", "em", "span", "code", "label", "sup", "font", "x-tag", "button"]))
                    inside += f"<{open_tags[-1]} class='c'>"
                words.append(f"w{rng.randrange(99)}")
                inside += words[-1]
                while open_tags and rng.random() < 0.5:
                    inside += f"</{open_tags.pop()}>"
                glue = rng.choice([" ", "\n  ", ", ", ""])
                inside += glue
                words.append(" " if glue.isspace() else glue)
            inside += "".join(f"</{t}>" for t in reversed(open_tags))
            markup += f"<{tag}>{inside}</{tag}>"
            blocks.append((tag in ("p", "h2"), "".join(words).strip()))
        expected = blocks[0][1]
        for (before, _), (after, text) in zip(blocks, blocks[1:], strict=False):
            expected += ("\n\n" if before or after else "\n") + text
        assert page_text(markup) == expected


def test_cells_over_several_rows_keep_columns():
    page = """<table><tr><td rowspan=2>tall</td><td>b1</td><td>c1</td></tr><tr><td>b2</td><td>c2</td></tr>
      <tr><td>a3<td rowspan=0>b3<td>c3<tr><td>a4<td>c4<tr><td colspan=2 rowspan=9>a5</table>"""
    assert page_text(page).split("\n") == ["tall  b1  c1", "      b2  c2", "a3    b3  c3", "a4        c4", "a5"]


def test_closed_dialogs_are_unseen():
    assert page_text("a<dialog>b</dialog><dialog open>c</dialog>") == "a\nc"


def test_broken_markup():
    assert page_text("a < b &lt; c <b") == "a < b < c <b"
    assert page_text("</div><p>x</span></table>y<!-- open") == "x y".replace(" ", "")
    assert page_text("<td>cell<li>item") != ""
    assert page_text("<div>" * 20_000 + "deep") == "deep"
    assert page_text("<a b='" * 2_000 + "x").endswith("x")


def test_quoted_values_of_any_length():
    long = "<p hidden>" * 1_000
    assert page_text(f"""<p data-x="{long}">a <img src='{long}'>b</p>""") == "a b"
    assert page_text(f"<p it's>a</p>{'b' * 5_000} isn't <i>c</i>") == f"a\n\n{'b' * 5_000} isn't c"
    assert page_text("<p title='x>a <b>b</b>") == "a b"


def test_broken_tags_take_linear_time():
    assert page_text("<a b='" * 200_000 + "x").endswith("x")
    assert page_text("<a b='>' " * 200_000 + "x").endswith("x")


def test_extract_text_of_odd_rows(spark):
    rows = [(1, "<p>x", "t"), (2, None, "t"), (3, "", "t"), (None, "<b>y", "t"), (1, "<p>x", "t"), (4, "z" * 10**6, "t")]
    pages = spark.createDataFrame(rows, "page_id bigint, html string, text string")
    assert sorted(map(tuple, extract_text(pages).collect()), key=str) == sorted(
        [(1, "x"), (2, ""), (3, ""), (None, "y"), (1, "x"), (4, "z" * 10**6)], key=str)
    assert extract_text(pages.limit(0)).count() == 0
