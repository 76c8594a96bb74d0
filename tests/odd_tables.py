"""Generate small input tables with many edge cases.

All data is synthetic, including the malformed JSON. Keys and timestamps have low cardinality, so ties,
duplicates and boundary values are common. The data is skewed: one entity has about a third of all rows.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow.parquet as pq

from firmtrace.defaults import FEED_START
from firmtrace.sources.schemas import INPUT_SCHEMAS
from firmtrace.sources.tables import table_location
from tests.support import arrow_table

KEYS = [f"{number:09d}" for number in range(36)] + ["", "å", "Ａ", "\U0001f600"]
NAMES = [None, "", "Blåbær AS", "Blåbær AS", "blåbær as ", 'Line\nbreak "quoted"']
PLAIN_BASES = ["100%", "100%", None, "50%", "50 %", "24.69%", "33.33%"]
BASES = [*PLAIN_BASES, "50,5%", "0%", "", "n/a", "1.2.3", "５０％", "51%\n", ".5"]
MALFORMED_BODIES = [
    None,
    "",
    "<html>",
    '{"a": [1,',
    "[{}]",
    "null",
    "{} trailing",
    "{}{}",
    "{'a': 1}",
    '"text"',
]
FLAGS = [None, False, False, True]
TICK = timedelta(microseconds=1)


def write_tables(data_dir: Path, tables: dict[str, list]) -> str:
    """Write all input tables to Parquet and return the directory. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), table_location(data_dir, name)
        )
    return str(data_dir)


class EdgeCaseTableGenerator(random.Random):
    def all(self, lookups_succeed: bool = True) -> dict[str, list]:
        return {
            "change_feed": self.change_feed(),
            "feed_cursors": [
                ("enheter", FEED_START, 40),
                ("partner", None, 0),
                ("manual", FEED_START, None),
                ("idle", None, 7),
            ],
            "feed_pages": self.pages("oppdaterteEnheter", self.page_notice),
            "search_pages": self.pages("enheter", self.search_hit),
            "entity_responses": self.responses(lookups_succeed),
            "entity_loads": [self.load(load_id) for load_id in self.ids(250)],
            "entity_staging": [self.staged(key) for key in self.sample(KEYS, 30)],
            "legacy_staging": [self.staged(key) for key in self.sample(KEYS, 15)],
            "entity_history": [
                self.version(version_id) for version_id in self.ids(150)
            ],
            "group_trees": [self.tree_call(tree_id) for tree_id in self.ids(60)],
            "group_edges": self.edges(),
        }

    def ids(self, count: int) -> list[int]:
        return self.sample(range(3 * count), count)

    def key(self) -> str:
        return KEYS[3] if self.random() < 1 / 3 else self.choice(KEYS)

    def mostly(self, default: object, *alternatives: object) -> object:
        return default if self.random() < 0.85 else self.choice(alternatives)

    def recent(self) -> datetime:
        half_hours = self.choice([self.randrange(-4, 12), self.randrange(-4, 150)])
        return (
            FEED_START
            + timedelta(minutes=30 * half_hours)
            + self.choice([0, 0, 1, -1]) * TICK
        )

    def past(self) -> datetime:
        month_start = datetime(
            self.choice([2020, 2024, 2025, 2026]),
            self.choice([1, 7, 10]),
            1,
            tzinfo=timezone.utc,
        )
        return self.mostly(
            month_start,
            month_start - TICK,
            month_start + TICK,
            month_start.replace(year=1969),
        )

    def sparse(self, fields: dict) -> dict:
        return {name: value for name, value in fields.items() if self.random() < 0.93}

    def call(self, document: object) -> dict:
        body = json.dumps(
            document, ensure_ascii=self.random() < 0.5, indent=self.choice([None, 1])
        )
        status = self.mostly(200, 201, 404, 410, 429, 500)
        return {
            "fetched_at": self.recent(),
            "status": status,
            "body": self.mostly(body, *MALFORMED_BODIES, body[:-1]),
        }

    def change_feed(self) -> list[tuple]:
        rows = []
        for _ in range(300):
            received_at = self.recent()
            change_id = (
                20
                + int((received_at - FEED_START) / timedelta(minutes=6))
                + self.randrange(-12, 12)
            )
            source = self.choice(
                ["enheter", "enheter", "enheter", "partner", "manual", "Enheter"]
            )
            event = (change_id, source, self.key())
            rows.append((*event, self.mostly(self.recent(), None), received_at))
            rows += self.mostly(
                [],
                [rows[-1]],
                [(*event, self.recent(), max(received_at, self.recent()))],
            )
        return rows

    def pages(self, items_field: str, make_item) -> list[dict]:
        def make_page() -> dict:
            items = [
                self.mostly(make_item(), None, {}, 7) for _ in range(self.randrange(25))
            ]
            return self.mostly(
                {"_embedded": {items_field: items}},
                {},
                {"_embedded": None},
                {"_embedded": {items_field: None}},
            )

        return [
            {"page_id": page_id, **self.call(make_page())} for page_id in self.ids(40)
        ]

    def page_notice(self) -> dict:
        timestamp = (
            self.recent()
            .astimezone(timezone(timedelta(hours=self.choice([0, 2]))))
            .isoformat()
        )
        return self.sparse(
            {
                "oppdateringsid": self.mostly(
                    2**60 + self.randrange(100), None, "soon", 2**70
                ),
                "organisasjonsnummer": self.mostly(self.key(), None),
                "dato": self.mostly(
                    timestamp.replace("+00:00", "Z"),
                    None,
                    "last week",
                    "2026-02-30T00:00:00Z",
                ),
            }
        )

    def search_hit(self) -> dict:
        return self.sparse(
            {
                "organisasjonsnummer": self.mostly(self.key(), None),
                "naeringskode1": self.mostly(
                    {"kode": self.choice(["68.200", "68", "68.1", "16.800"])},
                    None,
                    {},
                    [],
                ),
                "konkurs": self.mostly(False, True, None, "false", 0),
                "erIKonsern": self.choice([True, True, False, "true", 1, None]),
            }
        )

    def document(self, key: str | None) -> dict:
        address = {
            "adresse": self.choice(
                [None, [], [None], ["Testveien 1"], ["", "Bygg 2", None, ""]]
            ),
            "postnummer": "0150",
            "poststed": self.mostly("OSLO", "", None),
            "kommunenummer": self.choice(["0301", "4601"]),
        }
        fields = {
            "navn": self.choice(NAMES),
            "Navn": "another field",
            "organisasjonsform": self.mostly({"kode": "AS"}, None, ["AS"]),
            "naeringskode1": self.mostly(
                {"kode": "68.200", "beskrivelse": "Letting"}, None, {}
            ),
            "forretningsadresse": self.mostly(self.sparse(address), None),
            "konkurs": self.choice(FLAGS),
            "underAvvikling": self.choice(FLAGS),
            "registreringsdatoEnhetsregisteret": self.choice(
                [None, "2020-02-29", "1500-01-01"]
            ),
            "slettedato": self.mostly(None, "2024-01-05"),
            "respons_klasse": self.choice(
                [None, "Enhet", "SlettetEnhet", "slettetenhet"]
            ),
            "extra": self.choice([1, -2.5, "3", True, None, [], {}]),
        }
        return {"organisasjonsnummer": key, **self.sparse(fields)}

    def responses(self, lookups_succeed: bool) -> list[dict]:
        invalid_fields = [
            {"konkurs": "true"},
            {"underAvvikling": 0},
            {"slettedato": "2023-02-29"},
            {"slettedato": "2023-2-1"},
            {"slettedato": ""},
            {"registreringsdatoEnhetsregisteret": "2020-01-01\n"},
            {"registreringsdatoEnhetsregisteret": 20200101, "konkurs": []},
        ]
        rows = []
        for response_id in self.ids(260):
            key = self.key()
            document = self.document(self.mostly(key, None, self.key())) | self.mostly(
                {}, *invalid_fields
            )
            rows.append(
                {"response_id": response_id, "request_id": key, **self.call(document)}
            )
        for response_id, key in enumerate(KEYS if lookups_succeed else [], start=1000):
            body = json.dumps(self.document(self.mostly(key, KEYS[0])))
            response = {
                "fetched_at": FEED_START + timedelta(days=9),
                "status": self.mostly(200, 404, 410),
                "body": body,
            }
            rows.append({"response_id": response_id, "request_id": key, **response})
        return rows

    def attributes(self) -> dict:
        return {
            "name": self.choice([None, "", self.choice(NAMES)]),
            "legal_form": self.mostly("AS", None, ""),
            "industry_code": self.mostly("68.200", None, "", "4", "41.1"),
            "city": self.mostly("OSLO", None, "", "Oslo", "BERGEN"),
            "municipality": self.choice([None, "", "0301"]),
            "bankrupt": self.choice(FLAGS),
            "in_liquidation": self.choice(FLAGS),
            "registered_on": self.choice([None, date(2020, 1, 1)]),
        }

    def load(self, load_id: int) -> dict:
        key_fields = {
            "load_id": load_id,
            "batch_ts": self.past(),
            "entity_id": self.mostly(self.key(), None),
        }
        return (
            key_fields
            | self.attributes()
            | {"is_deleted": self.mostly(False, True, True, None)}
        )

    def staged(self, key: str) -> dict:
        metadata = {
            "fetched_at": self.mostly(self.recent(), None),
            "is_deleted": self.choice([*FLAGS, False, False]),
        }
        return {"entity_id": key} | self.attributes() | metadata

    def version(self, version_id: int) -> dict:
        valid_to = self.choice([None, self.past(), self.past()])
        validity = {"valid_from": self.past(), "valid_to": valid_to}
        validity["is_current"] = self.mostly(not valid_to, True, False)
        return (
            {"version_id": version_id, "entity_id": self.key()}
            | self.attributes()
            | validity
        )

    def pair(self) -> tuple[str, str]:
        """Return an edge in an eight-key cluster. Most point to a later key, so both roots and cycles occur."""
        cluster_offset = 8 * self.randrange(5)
        parent = self.randrange(7)
        forward_child = self.randrange(parent + 1, min(parent + 3, 8))
        child = self.mostly(
            forward_child, parent, max(parent - 1, 1), max(parent - 2, 1)
        )
        return KEYS[cluster_offset + parent], KEYS[cluster_offset + child]

    def edges(self) -> list[tuple]:
        rootless_edges = [
            ("x", "y"),
            ("y", "z"),
            ("z", "x"),
            ("z", "below"),
            ("below", KEYS[7]),
            ("self", "self"),
        ]
        return [
            (*edge, self.choice(BASES))
            for edge in sorted({self.pair() for _ in range(60)}) + rootless_edges
        ]

    def tree_call(self, tree_id: int) -> dict:
        def make_node(depth: int) -> dict:
            parent, child = self.pair()
            children = [
                make_node(depth + 1)
                for _ in range(self.randrange(3 if depth < 3 else 1))
            ]
            return self.sparse(
                {
                    "organisasjonsnummer": self.mostly(child, None, ""),
                    "parentOrganisasjonsnummer": self.mostly(parent, None, ""),
                    "grunnlag": self.choice(BASES),
                    "children": self.mostly(children, None, [None, *children]),
                }
            )

        return {"tree_id": tree_id, "request_id": self.key(), **self.call(make_node(0))}
