"""Main texts of made-up pages in layouts that the weights were not learned from."""

from __future__ import annotations

import itertools

from sentinela.llm import pages

ARTICLE = """<h1>Old &amp; new</h1><p>The mill &nbsp; ground
 corn for<br>a <b>hundred years.</b><div class="ads box"><p>Ten per cent off all lamps in our shop</p></div>
<p>Now it is a school.<p>Unclosed &lt;b&gt; lines &eacute; stay."""
TEXT = "Old & new\n\nThe mill ground corn for a hundred years.\n\nNow it is a school.\n\nUnclosed <b> lines é stay."


def test_layouts():
    weights = pages.learn_weights()
    for page in (
        f"<nav><ul><li><a href='/'>Start</a></ul></nav><article>{ARTICLE}</article><footer>&copy; The millers, all rights</footer>",
        f"<script>var a='</p><p>not text'</script><style>p {{}}</style><div class='entry'>{ARTICLE}</div><div id='comments'><p>Nice mill, well done</p></div>",
        f"<!-- <p>hidden</p> --><div class='cookie notice'>We use cookies to track you</div><main>{ARTICLE}</main><aside>Read about other mills</aside>",
        f"<body>{ARTICLE}",
    ):
        assert pages.extract(page, weights) == TEXT


def test_best_region_equals_trying_all():
    for scores in itertools.product((-2, -1, 0, 1, 3), repeat=5):
        start, end = pages.best_region(scores)
        best = max(sum(scores[i:j]) for i in range(6) for j in range(i, 6))
        assert sum(scores[start:end]) == max(0, best)


def test_rows_without_main_text_and_clashing_columns(spark):
    long = "word " * 200_000
    rows = [(1, None, "t"), (2, "", "t"), (3, "<nav>Menu</nav>", "t"), (4, "plain  words", "t"), (4, "plain  words", "t"),
            (5, f"<p>{long}</p>", "t"), (None, "<p title='a>b'>x</p></div><", "t")]
    df = spark.createDataFrame(rows, "page_id long, html string, text string")
    found = sorted((str(r["page_id"]), r["text"]) for r in pages.main_texts(df, pages.learn_weights()).collect())
    assert found == [("1", ""), ("2", ""), ("3", ""), ("4", "plain words"), ("4", "plain words"), ("5", long.strip()), ("None", "x\n\n<")]
    assert pages.main_texts(df.limit(0), pages.learn_weights()).collect() == []
