from __future__ import annotations

import random
from functools import cache

from carespark.llm.main_text import Node, Page, induce_template, main_text, match_trees, pruned
from tests.llm.conftest import prose

# A page made up for these tests, with everything around an article that sites put there.
SHOP = """<!doctype html><HTML><head><title>{title} - Shop</title><meta charset=utf-8><style>p > b {{}}</style></head>
<body class="page has-sidebar"><div id="cookieNotice"><p>We use cookies.</p></div><header><h2>The Shop</h2></header>
<div class=top><a href="/">Home</a> <a href='/x?a>b'>All goods</a></div><div role="search"><input value="x">Find</div>
<main><div class="post-header"><h1>{title}</h1></div><script>document.write("<p>no</p>")</script>{body}
<div class="share">Tell friends</div></main><div class="left-sidebar"><p>Also read: {other}</p></div>
<p>Prices include tax and are valid while stocks last.</p>
<section id=comments><article class="comment"><p>First! {other}</p></article></section><footer>&copy; Shop</footer></body></html>"""


def texts(spark, rows):
    table = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "'x' AS text", "1 AS host", "2 AS template")
    return [(r.page_id, r.text) for r in main_text(table.repartition(3)).collect()]


def test_article_without_its_surroundings(spark):
    rows, expected = [], []
    for i in range(12):
        body = f"<p>{prose(i)}&amp;\n <b>bold</b>er&nbsp;<br>text<p>{prose(100 + i)}<ul><li>one {i}<li><p>two {i}</ul>"
        rows.append((i, "https://Shop.example/a", SHOP.format(title=f"Item {i}", body=body, other=prose(200 + i))))
        expected.append((i, "\n\n".join([f"Item {i}", f"{prose(i)}& bolder text", prose(100 + i), f"one {i}", f"two {i}"])))
    assert sorted(texts(spark, rows)) == expected
    assert texts(spark, rows[:1]) == expected[:1]


def test_template_is_learned_from_the_pages_of_a_host(spark):
    page = "<div><div>Great offers every day</div><div>{0}</div><div>Visit us in town</div></div><table><tr><td>{1}<td>Legal notes</table>"
    rows = [(i, "http://plain.example/" + str(i), page.format(prose(i), prose(50 + i))) for i in range(20)]
    rows += [(99, "http://other.example", rows[0][2]), (100, None, rows[0][2])]
    found = dict(texts(spark, rows))
    assert all(found[i] == f"{prose(i)}\n\n{prose(50 + i)}" for i in range(20))
    assert found[99] == found[100] and "Great offers every day" in found[99]


def test_copies_of_a_page_are_no_template(spark):
    rows = [(i, "http://copy.example/", f"<p>{prose(1, 300)}</p><p>Copy {i}</p>") for i in range(30)]
    assert all(text == f"{prose(1, 300)}\n\nCopy {i}" for i, text in texts(spark, rows))


def test_odd_pages(spark):
    deep = "<div>" * 3000 + "deep" + "</div>" * 10
    long = "".join(f"<p>{i} {prose(i % 50)}</p>" for i in range(5000))
    odd = [None, "", "  ", "no markup &lt;b&gt;", "<p", "a < b <> c", "<script>x", "<!-- never ends", '<p title="open>x</p>', "</div></p>x", deep, long]
    found = dict(texts(spark, [(i, "u" if i % 2 else "http://odd.example", page) for i, page in enumerate(odd)] + [(3, None, odd[3])]))
    assert [found[i] for i in (0, 1, 2, 3, 6, 7, 9, 10)] == ["", "", "", "no markup <b>", "", "", "x", "deep"]
    assert found[11].count("\n\n") == 4999
    assert texts(spark, []) == []


def test_matching_pairs_as_many_nodes_as_possible():
    pick = random.Random(3)

    def tree(depth, counter):
        children = []
        for _ in range(pick.randint(0, 4)):
            if depth == 0 or pick.random() < 0.4:
                counter[0] += 1
                children.append(Node(pick.choice("xyz"), (), counter[0], 1))
            else:
                children.append(tree(depth - 1, counter))
        return Node(pick.choice(("div", "p")), tuple(children))

    @cache
    def most(a, b):
        if a.name != b.name:
            return 0

        @cache
        def rows(i, j):
            if not i or not j:
                return 0
            return max(rows(i - 1, j), rows(i, j - 1), rows(i - 1, j - 1) + most(a.children[i - 1], b.children[j - 1]))

        return 1 + rows(len(a.children), len(b.children))

    for _ in range(300):
        a, b = (tree(3, [0])._replace(name="") for _ in range(2))
        size, pairs = match_trees(a, b)
        assert size == most(a, b)
        assert len(set(pairs)) == len(pairs)


def test_template_needs_three_differing_pages():
    pages = [Page(f"<div>menu</div><p>{prose(i)}</p>").root for i in range(4)]
    assert induce_template(pages[:2]) is None
    assert induce_template(pages[:1] * 4) is None
    template = induce_template(pages)
    assert [pair[1] for pair in match_trees(template, pruned(pages[3], {template.children[0].children[0].name}))[1]] == [0]
