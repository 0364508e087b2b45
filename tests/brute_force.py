"""Pure-Python reference implementations of the file and listing jobs, using stdlib parsers."""

from __future__ import annotations

import codecs
import csv
import io
import re
import zipfile
import zlib
from dataclasses import dataclass, field
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from html.parser import HTMLParser
from urllib.parse import urljoin

from pandas._libs.parsers import STR_NA_VALUES

from balancete.schema import REGISTRY_COLUMNS

_EOF_SENTINEL = "\x1eend of file"


@dataclass
class ParsedFile:
    path: str
    member: str | None
    modified_at: datetime
    size: int = 0
    text: str = ""
    encoding: str | None = None
    fault: str | None = None
    spellings: list[str] = field(default_factory=list)
    accepted: dict[int, dict] = field(default_factory=dict)
    rejected: dict[int, str] = field(default_factory=dict)

    @property
    def header(self) -> list[str]:
        return [raw_name.strip().lower() for raw_name in self.spellings]


def parse_file(source: dict, member: str | None, data: bytes) -> ParsedFile:
    parsed = ParsedFile(source["path"], member, source["modified_at"], len(data))
    parsed.encoding = (
        "UTF-8" if data.decode(errors="replace").encode() == data else "ISO-8859-1"
    )
    parsed.text = data.removeprefix(codecs.BOM_UTF8).decode(parsed.encoding)
    # The sentinel parses as a separate record unless the file ends inside a quoted field.
    lines = io.StringIO(f"{parsed.text}\n{_EOF_SENTINEL}", newline="")
    *records, last_record = (
        record for record in csv.reader(lines, delimiter=";") if record
    )
    if not records:
        parsed.fault = "no_header"
        return parsed
    parsed.spellings = records[0]
    if len(set(parsed.header)) < len(parsed.header):
        parsed.fault, parsed.spellings = "duplicate_column", []
        return parsed
    for record_number, record in enumerate(records[1:], 1):
        if len(record) > len(parsed.header):
            parsed.rejected[record_number] = "too_many_fields"
        else:
            values = (None if value in STR_NA_VALUES else value for value in record)
            parsed.accepted[record_number] = dict(zip(parsed.header, values))
    if last_record != [_EOF_SENTINEL]:
        parsed.rejected[len(records)] = "open_quote"
    return parsed


def select_files(files: list[dict], suffix: str) -> list[dict]:
    matching_files = (
        f for f in files if f["path"].endswith(suffix) and "/" not in f["path"]
    )
    return sorted(matching_files, key=lambda source: source["path"])


def parse_csv_files(files: list[dict]) -> list[ParsedFile]:
    return [
        parse_file(source, None, source["content"])
        for source in select_files(files, ".csv")
    ]


def parse_archive_members(files: list[dict]) -> list[ParsedFile]:
    members = []
    for source in select_files(files, ".zip"):
        try:
            archive = zipfile.ZipFile(io.BytesIO(source["content"]))
            contents = {name: archive.read(name) for name in sorted(archive.namelist())}
        except (zipfile.BadZipFile, zlib.error):
            members.append(
                ParsedFile(
                    source["path"], None, source["modified_at"], fault="bad_archive"
                )
            )
        else:
            members += [
                parse_file(source, n, d)
                for n, d in contents.items()
                if n.endswith(".csv")
            ]
    return members


def rejects(files: list[ParsedFile]) -> list[tuple]:
    file_rejects = [(f.path, f.member, None, f.fault) for f in files if f.fault]
    return file_rejects + [
        (f.path, f.member, *reject) for f in files for reject in f.rejected.items()
    ]


def clean_record(record: dict) -> dict:
    row = dict.fromkeys(REGISTRY_COLUMNS) | record
    for name, max_length in (("telefone", 15), ("fax", 15), ("cep", 10)):
        row[name] = row[name] and row[name][:max_length]
    region = _parse_decimal(row["regiao_de_comercializacao"])
    fits_int64 = region is not None and -(2**63) <= int(region) < 2**63
    return row | {"regiao_de_comercializacao": int(region) if fits_int64 else None}


def normalize_key(text: str | None) -> str | None:
    return (text or "").strip(" ") or None


def amount(text: str | None) -> Decimal | None:
    number = _parse_decimal(text and text.replace(",", "."))
    if number is None or abs(number) >= Decimal("9999999999999999.995"):
        return None
    return number.quantize(Decimal("0.01"), ROUND_HALF_UP) + 0


def _parse_decimal(text: str | None) -> Decimal | None:
    is_number = re.fullmatch(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *", text or "")
    return Decimal(text) if is_number else None


def compute_control_totals(rows: list[dict]) -> tuple:
    closing_balances = [
        value
        for row in rows
        if (value := amount(row.get("vl_saldo_final"))) is not None
    ]
    insurers = {normalize_key(row.get("reg_ans")) for row in rows} - {None}
    return len(rows), len(insurers), sum(closing_balances) if closing_balances else None


class _AnchorParser(HTMLParser):
    """Collect ``[href, text after the end tag]`` for each anchor."""

    def __init__(self):
        super().__init__()
        self.found = []
        self._open = self._closed = None

    def handle_starttag(self, tag, attrs):
        self._closed = None
        if tag == "a":
            self._open = (
                [dict(attrs)["href"] or "", ""] if "href" in dict(attrs) else None
            )
            self.found += [self._open] if self._open else []

    def handle_endtag(self, tag):
        self._closed = None
        if tag == "a":
            self._open, self._closed = None, self._open

    def handle_comment(self, data):
        self._closed = None

    def handle_data(self, data):
        if self._closed:
            self._closed[1] += data


def succeeded(page: dict) -> bool:
    return page["http_status"] is not None and page["http_status"] < 400


def extract_anchors(page: dict) -> list[tuple[str, str]]:
    parser = _AnchorParser()
    parser.feed(page["html"] or "" if succeeded(page) else "")
    parser.close()
    return [
        (urljoin(page["url"], href), trailing_text)
        for href, trailing_text in parser.found
    ]


def extract_links(page: dict) -> list[str]:
    return [link for link, _ in extract_anchors(page)]


def sort_by_fetch_order(pages: list[dict]) -> list[dict]:
    return sorted(pages, key=lambda page: (page["fetched_at"], page["fetch_id"]))


def get_latest_pages(pages) -> list[dict]:
    return list({page["url"]: page for page in sort_by_fetch_order(pages)}.values())


def classify_listing_url(url: str) -> tuple[str, str, int | None] | None:
    """Return the folder, suffix and year of a target listing as of 2025, or ``None`` otherwise."""
    if match := re.search(r"/demonstracoes_contabeis/(202[345])/\Z", url):
        return "demonstracoes_contabeis", ".zip", int(match[1])
    return (
        ("operadoras_ativas", ".csv", None)
        if url.endswith("/operadoras_ativas/")
        else None
    )


def extract_file_links(pages: list[dict]) -> list[tuple]:
    """Return the folder, file name, link, year, page URL and position of each target file link."""
    return [
        (
            listing_info[0],
            link.rsplit("/", 1)[-1],
            link,
            listing_info[2],
            page["url"],
            position,
        )
        for page in pages
        if (listing_info := classify_listing_url(page["url"]))
        for position, link in enumerate(extract_links(page), 1)
        if link.endswith(listing_info[1])
    ]


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def connected_components(nodes, edges) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            larger, smaller = sorted(
                (components[a], components[b]), key=len, reverse=True
            )
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return components


def like(name: str, term: str) -> bool:
    tokens = re.findall(r"\\.|.", f"%{term}%", re.DOTALL)
    pattern = "".join(
        {"%": ".*", "_": "."}.get(token, re.escape(token[-1])) for token in tokens
    )
    return bool(re.fullmatch(pattern, name, re.DOTALL))
