"""Tests for boilerplate removal, using synthetic pages."""

from spikewatch.llm.line_templates import (
    TemplateRules,
    drop_recurring_lines,
    find_recurring_templates,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_clashing_columns_kept,
    make_documents_df,
    to_sorted_tuples,
    generate_text,
)

AUTHORS = ["ann", "bob", "cy", "dee", "eve", "flo"]


def make_page(page_number: int) -> tuple[str, str]:
    """Return a page's raw text and its expected text after boilerplate removal."""
    lines = [
        (f"Page {page_number} of 12, updated on 2024-01-0{page_number}", False),
        (generate_text(page_number), True),
        ("", True),
        (f" This article was\twritten by  {AUTHORS[page_number]}\r", False),
        (f"This article was {generate_text(page_number + 50, 3)}", True),
        ("Yes.", True),
        (f"{page_number} 17 29 31", True),
        ("All rights reserved.", False),
    ]
    return "\n".join(line for line, _ in lines), "\n".join(
        line for line, should_keep in lines if should_keep
    )


PAGES = [(i, make_page(i)[0]) for i in range(len(AUTHORS))]
UNCHANGED_ROWS = [
    *[(100 + i, generate_text(100)) for i in range(20)],
    *[
        (200 + i, f"{generate_text(200 + i)}\nOnly four texts have this")
        for i in range(4)
    ],
    (300, "A refrain within one text\n" * 9),
    *EDGE_CASE_ROWS,
]


def test_drops_only_lines_matching_recurring_templates(spark, unmerged):
    docs_df = make_documents_df(
        spark, [*PAGES, PAGES[0], (None, "All rights reserved."), *UNCHANGED_ROWS]
    )
    rows = drop_recurring_lines(docs_df).collect()
    cleaned = [(i, make_page(i)[1], [0, 3, 7]) for i in [*range(len(AUTHORS)), 0]] + [
        (None, "", [0])
    ]
    expected = cleaned + [(*row, []) for row in UNCHANGED_ROWS]
    assert to_sorted_tuples(
        (row.doc_id, row.text, row.dropped_lines) for row in rows
    ) == to_sorted_tuples(expected)
    assert {(row.doc_id, row.n_lines) for row in rows} >= {
        (0, 8),
        (300, 10),
        (900, 0),
        (901, 0),
        (903, 1),
    }
    assert_clashing_columns_kept(rows)


def test_templates_have_wildcards_for_numbers_and_varying_words(spark):
    assert sorted(
        find_recurring_templates(make_documents_df(spark, [*PAGES, PAGES[0]])).collect()
    ) == [
        ("All rights reserved.", 6, 7),
        ("Page <*> of <*> updated on <*>", 6, 7),
        ("This article was written by <*>", 6, 7),
    ]


def test_keep_first_preserves_first_document_and_its_duplicates(spark):
    rows = drop_recurring_lines(
        make_documents_df(spark, [*PAGES, (77, PAGES[0][1])]), keep_first=True
    ).collect()
    assert {row.doc_id for row in rows if not row.dropped_lines} == {0, 77}


def test_drops_short_lines_at_frequency_threshold(spark, unmerged):
    boilerplate = "Advertisement\nRead more\nPage {0} of 20\n版权所有\n第{0}页，共20页"
    bodies = [
        f"{generate_text(i)}\n{i} 1.5 2024-01-02" + "\nYes." * bool(i)
        for i in range(20)
    ]
    docs_df = make_documents_df(
        spark,
        [(i, f"{boilerplate.format(i)}\n{text}") for i, text in enumerate(bodies)],
    )
    assert {
        row.doc_id: row.text for row in drop_recurring_lines(docs_df).collect()
    } == dict(enumerate(bodies))


def test_frequent_short_templates_allow_an_extra_wildcard(spark, unmerged):
    names = [(first, f"{last}son") for first in AUTHORS[:5] for last in AUTHORS[:4]]
    credits = [
        f"This article was written by {first} {last}\nPhoto taken by {first}{last}"
        for first, last in names
    ]
    bodies = [
        generate_text(i) + f"\nWe went to {generate_text(i, 2)}" * bool(i)
        for i in range(20)
    ]
    texts = [
        f"{credit}\nShare this page with friends\n{text}"
        for credit, text in zip(credits, bodies)
    ]
    docs_df = make_documents_df(spark, list(enumerate(texts)))
    assert sorted(find_recurring_templates(docs_df).collect()) == [
        ("Photo taken by <*>", 20, 20),
        ("Share this page with friends", 20, 20),
        ("This article was written by <*> <*>", 20, 20),
    ]
    cleaned_texts = {
        row.doc_id: row.text
        for row in drop_recurring_lines(docs_df, keep_first=True).collect()
    }
    assert cleaned_texts == dict(enumerate([texts[0], *bodies[1:]]))
    assert find_recurring_templates(docs_df, TemplateRules(similarity=1)).count() == 1


def test_empty_input_returns_no_rows(spark):
    assert drop_recurring_lines(make_documents_df(spark, [])).collect() == []
