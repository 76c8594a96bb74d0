"""Tests for parsing entity documents, feed pages and group trees. All bodies, valid or malformed, are synthetic."""

import json
import random
from datetime import date
from functools import partial

from pyspark.sql.functions import lit

from firmtrace.functions.json_text import as_text, read_without_recursion
from firmtrace.operators import responses
from firmtrace.operators.calls import count_daily_outcomes
from firmtrace.operators.edges import latest_edges
from firmtrace.operators.trees import parse_trees, extract_tree_edges
from firmtrace.plans.loading import UNREADABLE_FEED_PAGES, load_feed_pages
from tests.support import at, make_df, collect_sorted


def calls(spark, table_name, api_responses):
    """Build a DataFrame of landed calls for the key 'asked' from (status, body) pairs. Bodies are text or objects."""
    rows = [
        (
            call_id,
            "asked",
            at(),
            status,
            body if body is None or isinstance(body, str) else json.dumps(body),
        )
        for call_id, (status, body) in enumerate(api_responses)
    ]
    return make_df(spark, table_name, rows)


def node(parent, child, basis=None, *children):
    return {
        "parentOrganisasjonsnummer": parent,
        "organisasjonsnummer": child,
        "grunnlag": basis,
        "children": children,
    }


def test_parses_documents_into_staging_rows(spark):
    full_document = {
        "organisasjonsnummer": "001",
        "navn": "Blåbær Eiendom",
        "forretningsadresse": {
            "adresse": ["Bygg 2", None, "", "Testveien 1"],
            "postnummer": "0150",
        },
        "konkurs": False,
        "unknown": {"navn": "ignored"},
    }
    api_responses = [
        (200, full_document),
        (
            200,
            {
                "organisasjonsnummer": "002",
                "forretningsadresse": ["not an object"],
                "konkurs": True,
            },
        ),
        (
            200,
            {
                "organisasjonsnummer": "003",
                "navn": "Gone",
                "respons_klasse": "SlettetEnhet",
            },
        ),
        (200, {"organisasjonsnummer": "004", "slettedato": "2024-01-05"}),
        (410, full_document),
        (404, full_document),
        (503, full_document),
    ]
    staging_df = responses.staging_rows(
        responses.parse_responses(calls(spark, "entity_responses", api_responses))
    )
    assert collect_sorted(
        staging_df,
        "entity_id",
        "name",
        "address",
        "postal_code",
        "bankrupt",
        "is_deleted",
        "deleted_on",
    ) == [
        ("001", "Blåbær Eiendom", "Bygg 2, , Testveien 1", "0150", False, False, None),
        ("002", None, "", None, True, False, None),
        ("003", "Gone", "", None, None, True, None),
        ("004", None, "", None, None, True, date(2024, 1, 5)),
        ("asked", None, None, None, None, True, None),
    ]


def test_reports_first_validation_failure(spark):
    prefix = '{"organisasjonsnummer": "1"'
    expected_reasons = {
        prefix + "}\n": None,
        prefix + ', "konkurs": null, "slettedato": null}': None,
        prefix + ', "konkurs": "no", "konkurs": true}': None,
        prefix + ', "slettedato": "0001-01-01"}': None,
        prefix + ', "x": 1, "x": 2, "forretningsadresse": ["a"]}': None,
        prefix + ', "x": ' + "[" * 30_000 + "]" * 30_000 + "}": None,
        prefix + ', "navn": ' + "[" * 30_000 + "]" * 30_000 + "}": None,
        prefix + ', "x": ' + "9" * 5_000 + "}": None,
        prefix + ', "konkurs": {"a": 1, "a": 2}}': "bad_flag",
        prefix + ', "x": ' + "[" * 30_000 + "]" * 29_999 + "}": "malformed",
        prefix + "},null]} junk": "malformed",
        prefix + "}}} junk": "malformed",
        prefix + '}, "more": {}': "malformed",
        '{}}, "sealed": {"again": ' + prefix + "}": "malformed",
        prefix: "malformed",
        prefix + "} x": "malformed",
        prefix + "}]}": "malformed",
        prefix + "}, {}": "malformed",
        prefix + ",}": "malformed",
        prefix + ', "n": NaN}': "malformed",
        prefix + ', "naeringskode1": {"kode": oops}}': "malformed",
        prefix + ', "navn": "raw\nline break"}': "malformed",
        "[" + prefix + "}]": "malformed",
        '{"Organisasjonsnummer": "1", "slettedato": "x"}': "no_key",
        prefix + ', "slettedato": "0000-01-01", "konkurs": 1}': "bad_date",
        prefix + ', "slettedato": "2024-01-05T00:00"}': "bad_date",
        prefix + ', "underAvvikling": "false"}': "bad_flag",
    }
    parsed_df = responses.parse_responses(
        calls(spark, "entity_responses", [(200, body) for body in expected_reasons])
    )
    assert (
        dict(
            zip(
                expected_reasons,
                (
                    reason
                    for _, reason in collect_sorted(parsed_df, "response_id", "reason")
                ),
            )
        )
        == expected_reasons
    )


def test_duplicate_field_is_profiled_once(spark):
    bodies = ['{"a": 1, "A": null, "a": "1"}', '{"a": {"x": 1, "x": 2}, "b": 1}']
    profile_df = responses.profile_fields(
        calls(spark, "entity_responses", [(200, body) for body in bodies])
    )
    fields = collect_sorted(profile_df, "field", "json_type", "documents")
    assert fields == [
        ("A", "null", 1),
        ("a", "object", 1),
        ("a", "string", 1),
        ("b", "number", 1),
    ]


def test_iterative_parser_matches_json_loads():
    def try_parse(parse, text):
        try:
            return [parse(text)]
        except ValueError:
            return None

    rng = random.Random(0)
    fragments = [*"{}[][],: ", '"a":', '"b"', "1.50", "null", "[]", '{"a":']
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 7))) for _ in range(30_000)
    ]
    expected = [try_parse(partial(json.loads, parse_float=str), text) for text in texts]
    assert [try_parse(read_without_recursion, text) for text in texts] == expected
    compact_json = '{"a":[1.50,"é",null,{}],"b":[]}'
    assert as_text(read_without_recursion(compact_json)) == compact_json


def test_feed_page_load_is_idempotent_and_quarantines_unreadable_pages(spark, store):
    events = [
        {"oppdateringsid": 11, "dato": "2026-08-20T02:00:00+02:00"},
        {},
        {"dato": "2026-08-20T02:00Z"},
    ]
    valid_body = json.dumps({"_embedded": {"oppdaterteEnheter": events}})
    api_responses = {
        1: (200, valid_body),
        2: (500, valid_body),
        3: (200, valid_body[:-1]),
        4: (200, "{}"),
    }
    pages_df = make_df(
        spark,
        "feed_pages",
        [(page_id, at(), *response) for page_id, response in api_responses.items()],
    )
    for _ in range(2):
        loaded = collect_sorted(load_feed_pages(store, pages_df))
        assert loaded == [
            (1, 0, 11, None, at()),
            (1, 1, None, None, None),
            (1, 2, None, None, at(2)),
        ]
    assert collect_sorted(
        store.table(UNREADABLE_FEED_PAGES).read(), "page_id", "reason"
    ) == [(2, "http"), (3, "malformed")]


def test_traverses_trees_in_pre_order_and_keeps_latest_edges(spark):
    subtree = node("A", "B", "80%", node("", "C", None, node("C", "D", "60%")))
    children = [subtree, node("C", "D", "70%"), node("Z", "E", 12.5)]
    edges_df = extract_tree_edges(
        calls(
            spark,
            "group_trees",
            [(200, {"children": children}), (200, {"children": [node("A", "B")]})],
        )
    )
    assert collect_sorted(
        edges_df, "tree_id", "position", "depth", "parent_id", "child_id", "basis"
    ) == [
        (0, 1, 1, "A", "B", "80%"),
        (0, 3, 3, "C", "D", "60%"),
        (0, 4, 1, "C", "D", "70%"),
        (0, 5, 1, "Z", "E", "12.5"),
        (1, 1, 1, "A", "B", None),
    ]
    assert collect_sorted(latest_edges(edges_df)) == [
        ("A", "B", None, 2),
        ("C", "D", "70%", 2),
        ("Z", "E", "12.5", 1),
    ]


def test_parses_all_levels_of_deeply_nested_tree(spark):
    level_template = (
        '{"parentOrganisasjonsnummer": "%d", "organisasjonsnummer": "%d", "children": ['
    )
    levels = "".join(level_template % (i, i + 1) for i in range(20_000))
    body = '{"children": [' + levels + "]}" * 20_001
    trees_df = calls(spark, "group_trees", [(200, body), (200, body[:-1])])
    assert collect_sorted(extract_tree_edges(trees_df), "position", "depth") == [
        (n, n) for n in range(1, 20_001)
    ]
    assert collect_sorted(count_daily_outcomes(trees_df), "readable", "malformed") == [
        (1, 1)
    ]


def test_reports_reason_for_skipped_trees_and_tolerates_invalid_nodes(spark):
    edge_case_tree = {
        "children": [
            5,
            {"children": "none"},
            node("a", "b", "half a pair \ud83d"),
            node("a", "c", [True]),
        ]
    }
    trees_df = calls(
        spark,
        "group_trees",
        [
            (200, edge_case_tree),
            (201, edge_case_tree),
            (200, None),
            (200, '{"children": NaN}'),
            (200, [edge_case_tree]),
        ],
    )
    reasons = [
        reason
        for _, reason in collect_sorted(parse_trees(trees_df), "tree_id", "reason")
    ]
    assert reasons == [None, "http", "malformed", "malformed", "malformed"]
    assert collect_sorted(extract_tree_edges(trees_df), "position", "basis") == [
        (3, "half a pair ?"),
        (4, "[true]"),
    ]


def test_tree_with_truncated_utf8_is_flagged_as_malformed(spark):
    truncated_body = lit('{"navn": "blå'.encode()[:-1]).cast("string")
    trees_df = calls(spark, "group_trees", [(200, None)]).withColumn(
        "body", truncated_body
    )
    assert collect_sorted(parse_trees(trees_df), "reason") == [("malformed",)]
