"""Generate a small synthetic export with ties, duplicates, nulls and deliberately corrupted text.

The data is skewed: one member, one transaction and one file each have about a third of the rows.
"""

import json
from datetime import datetime, timedelta
from random import Random

from milepost.storage import tables
from tests.support.rows import (
    HEADER,
    make_document,
    member,
    make_member_line,
    make_redemption,
    write_parquet,
)

_BAD_DATES = [
    None,
    "",
    " ",
    "20240230",
    "2024-01-15",
    "2024115",
    "00000000",
    "\t20240115",
    "٢٠٢٤",
]
_NUMBERS = [
    None,
    "",
    "0",
    "-5",
    "0.4",
    "0.5",
    "12000.5",
    "1e3",
    "+7",
    "1,000",
    "NaN",
    "1" * 25,
]
_COUNTRY_SPELLINGS = {
    "US": "USA",
    "USA": "USA",
    "IN": "IND",
    "CA": "CAN",
    "036": "AUS",
    "NZ": "NZL",
}
_PROPOSED_COUNTRY_SPELLINGS = {
    "US": "USA",
    "USA": "USA",
    "IN": "IND",
    "036": "AUS",
    "PH": "PHL",
}
_TRANSACTION_KEYS = ("txn_id", "txn_date", "partner", "miles_redeemed", "status")


class EdgeCaseRecordGenerator:
    """Random record generator that is deterministic for a given seed."""

    def __init__(self, seed=1):
        self._random = Random(seed)

    def members(self, count):
        return [self._member() for _ in range(count)]

    def redemptions(self, count):
        records = [self._redemption() for _ in range(count)]
        return records + records[: count // 10]

    def write_export(self, export_dir):
        """Write every source table as a Parquet file."""
        members = self.members(600)
        reloads = [
            self._member() | {key: record[key] for key in tables.QUARANTINE_MEMBERS.key}
            for record in members[:60]
        ]
        for record in reloads:
            record["ingestion_timestamp"] += timedelta(microseconds=1)
        records_by_table = {
            tables.RAW_MEMBER_FEED: members + reloads,
            tables.RAW_REDEMPTION_FEED: self.redemptions(1500),
            tables.REDEMPTION_DOCUMENTS: [
                make_document(self._payload(), self._load_time(), self._file("json"))
                for _ in range(200)
            ],
            tables.MEMBER_FEED_LINES: self._lines("txt", self._member_line),
            tables.REDEMPTION_FEED_LINES: self._lines("json", self._document_line),
            tables.INGESTION_LOGS: [
                self._log_entry(log_id) for log_id in range(1, 60, 3)
            ],
            tables.COUNTRY_MAPPING: _make_mapping_rows(_COUNTRY_SPELLINGS),
            tables.PROPOSED_COUNTRY_MAPPING: _make_mapping_rows(
                _PROPOSED_COUNTRY_SPELLINGS
            ),
        }
        for table, records in records_by_table.items():
            write_parquet(export_dir / f"{table.name}.parquet", table, records)

    def _pick(self, *choices, odd=()):
        return self._random.choice(
            odd if odd and self._random.random() < 0.05 else choices
        )

    def _key(self, prefix, cardinality):
        number = (
            0 if self._random.random() < 1 / 3 else self._random.randrange(cardinality)
        )
        key = f"{prefix}{number}"
        return self._pick(key, odd=[None, "", "  ", f" {key} ", f"0{key}", key.lower()])

    def _file(self, extension):
        stem = self._pick(
            "big", "big", "big", "a", "B", "é 1+1", "50%", "x=[y]", "in/c"
        )
        return f"{stem}.{extension}"

    def _load_time(self):
        day = datetime(2024, self._pick(1, 2, 5, 6, 9, 10, 12), self._pick(1, 15, 29))
        return day + timedelta(
            hours=self._pick(0, 0, 7, 23), microseconds=self._pick(0, 0, 1500)
        )

    def _day(self):
        day = datetime(2023, 11, 1) + timedelta(days=self._random.randrange(0, 460, 5))
        return self._pick(f"{day:%Y%m%d}", f" {day:%Y%m%d}", odd=_BAD_DATES)

    def _member(self):
        name = f"Zoë {self._random.randrange(400)}"
        return member(
            self._key("M", 150),
            self._load_time(),
            member_name=self._pick(name, odd=[None, " ", "x" * 256]),
            enrollment_date=self._day(),
            last_flight_date=self._pick(self._day(), "20240601", None),
            tier_code=self._pick(
                "GLD", " slv", "PLT ", "brz", odd=[None, "", "DIA", "GLD\t"]
            ),
            state=self._pick("CA", None, "Far North"),
            country=self._pick(
                "us", "USA", " in", "CA", "036", "NZ", odd=[None, "", "PH", "36"]
            ),
            post_code=self._pick(None, "04001", odd=_NUMBERS),
            dob=self._pick(
                "3051985", "01161960", "0115200012", odd=[None, "01162025", "13011990"]
            ),
            is_active=self._pick("A", "i", odd=[None, "", "X"]),
            source_file_name=self._file("txt"),
        )

    def _redemption(self):
        miles = str(self._random.randrange(1, 5) * 500)
        status = self._pick("COMPLETED", "completed ", "PENDING", "CANCELLED")
        return make_redemption(
            self._key("T", 700),
            self._key("M", 180),
            self._load_time(),
            feed_date=self._day(),
            txn_date=self._day(),
            partner=self._pick("HomeAir", " homeair", "Ñandú Air", "Blue", None, ""),
            miles_redeemed=self._pick(miles, miles, "5000000000", odd=_NUMBERS),
            status=self._pick(status, odd=[None, "", "?"]),
            source_file_name=self._file("json"),
        )

    def _element(self):
        record = self._redemption()
        element = {key: record[key] for key in _TRANSACTION_KEYS}
        extra_fields = self._pick(
            {}, {"channel": "web"}, {"miles_redeemed": 12.5}, {"TXN_ID": True}
        )
        return self._pick(element | extra_fields, odd=[None, 7, [], {}])

    def _payload(self):
        elements = [self._element() for _ in range(self._random.randrange(4))]
        payload = {
            "member_id": self._pick(self._key("M", 180), odd=[17]),
            "feed_date": self._day(),
            "redemptions": self._pick(
                elements, odd=[None, 5, {"only": self._element()}]
            ),
        }
        return json.dumps(self._pick(payload, odd=[[payload], {}, "text"]))

    def _member_line(self):
        record = self._member()
        line = make_member_line(
            **{field: record[field] for field in tables.MEMBER_FEED_FIELDS}
        )
        return self._pick(
            line, f"{line}|4001", odd=["", " ", "|D|NULL", f"{line}�", HEADER]
        )

    def _document_line(self):
        line = self._payload()
        return self._pick(
            line, odd=["", "  ", line[:-1], f"{line} x", "{'member_id': 1}"]
        )

    def _lines(self, extension, make_line):
        return [
            {
                "source_file_name": self._file(extension),
                "byte_offset": index * 100_000,
                "line": make_line(),
                "arrived_at": datetime(2025, 1, self._pick(8, 9, 14)),
            }
            for index in range(300)
        ]

    def _log_entry(self, log_id):
        target_table, extension = self._pick(
            (tables.RAW_MEMBER_FEED.qualified_name, "txt"),
            (tables.REDEMPTION_DOCUMENTS.qualified_name, "json"),
            ("RAW.OTHER", "txt"),
        )
        return {
            "log_id": log_id,
            "batch_id": "BATCH",
            "target_table": target_table,
            "source_file_name": self._file(extension),
            "stage_name": "@STAGE",
            "status": self._pick("LOADED", "PARTIALLY_LOADED", "FAILED", "FAILED"),
            "rows_parsed": 70,
            "rows_loaded": self._pick(0, 70),
            "errors_seen": 0,
            "load_timestamp": self._load_time(),
            "loaded_by": "LOADER",
        }


def _make_mapping_rows(code_mapping):
    return [
        {
            "raw_country_code": raw_code,
            "standard_country_code": code,
            "country_name": f'"{code}", ',
        }
        for raw_code, code in code_mapping.items()
    ]
