"""Generate small test tables with nulls, duplicates, ties and malformed values.

All names, numbers and addresses are synthetic, and the malformed data is intentional.
"""

from __future__ import annotations

import zipfile
from datetime import datetime, timedelta
from random import Random

from balancete.schema import LEDGER_COLUMNS, REGISTRY_COLUMNS
from tests.helpers import (
    CLAIM_DESCRIPTION,
    make_zip_archive,
    make_file_row,
    make_ledger_row,
)

KEYS = [f"{number:03d}" for number in range(1, 15)]
EDGE_CASE_KEYS = [
    None,
    "",
    " ",
    " 001",
    "002  ",
    "003\t",
    "004.0",
    " 005",
    "999",
    "é😀",
]
DATES = [
    f"{year}-{month:02d}-01" for year in (2022, 2023, 2024) for month in (1, 4, 7, 10)
]
EDGE_CASE_DATES = [
    None,
    "",
    "2024-02-30",
    "2024-02-29",
    "01/10/2024",
    " 31/12/2024 ",
    "31/02/2024",
    "2024-1-1",
    " 2024-10-01",
    "2024-12-31 ",
    "2024-10-01\t",
    "2024-10-01\n",
    "2024-10-01 00:00",
    "2024-11-14",
    "2024-11-15",
    "2025-01-01",
    "2025-06-15",
    "2025-07-01",
    "2044-10-01",
    "0000-00-00",
    "2021-10-15",
]
AMOUNTS = ["0", "10,00", "-10,00", "25,5", "-300,25", "-1000.75", "7", "-42,42"]
EDGE_CASE_AMOUNTS = [
    None,
    "",
    " ",
    "-",
    "1.234,56",
    "-1.234.567,891",
    "12.34,56",
    "R$ 5,00",
    "(5,00)",
    "1e3",
    " 5,005 ",
    "-5,005",
    "+3",
    ",5",
    "5,",
    "5\t",
    "NaN",
    "99999999999999999",
    "1,2,3",
    "١٢",
]
ACCOUNTS = [
    "3",
    "311",
    "4",
    "41",
    "411",
    "412",
    "4111",
    "4112",
    "41110007",
    "41110008",
    "461",
]
EDGE_CASE_ACCOUNTS = [None, "", " ", "4 ", "4%", "4é😀", "52", "52999"]
DESCRIPTIONS = [
    CLAIM_DESCRIPTION,
    CLAIM_DESCRIPTION,
    CLAIM_DESCRIPTION,
    "CONTRAPRESTAÇÕES EFETIVAS DE PLANOS",
    "CAIXA",
]
EDGE_CASE_DESCRIPTIONS = [
    None,
    "",
    CLAIM_DESCRIPTION.lower(),
    CLAIM_DESCRIPTION.replace("MEDICO", "MÉDICO"),
    CLAIM_DESCRIPTION.replace("MEDICO", "MÉDICO"),
    CLAIM_DESCRIPTION.replace("/ ", "/"),
    'MEDICO HOSPITALAR;\n"X" EVENTOS/ SINISTROS CONHECIDOS OU AVISADOS',
    f"{'nota ' * 1000}{CLAIM_DESCRIPTION} E CONTRAPRESTAÇÕES EFETIVAS",
]
NAMES = [
    None,
    "",
    "...",
    "A",
    "AB",
    "ALFA SAÚDE LTDA",
    "Alfa Saude Ltda.",
    "ALFAS SAÚDE LTDA",
    "ALAF SAÚDE LTDA",
    "Beta Saúde",
    "Vida 100%",
    "Vida 1000",
    "Sul\\Norte",
    "Gama_Med",
    'd\'Oeste "Mais"',
    "Delta\nsaúde",
    "保险 😀",
    "Odonto; Sorriso",
    "Ôdonto Sorrisos",
]
SEARCH_TERMS = [
    None,
    "",
    " ",
    "saúde",
    "SAÚDE",
    "saude",
    "sa_de",
    "100%",
    "100\\%",
    "100\\",
    "\\",
    "\\\\",
    "%",
    "_",
    "__%_",
    "_" * 16,
    "\\_med",
    "\\a\\l",
    "a%a%ltda",
    "' OR 1=1 --",
    "a.f",
    "(",
    "[a-z]",
    "\\E",
    "\\Q",
    "$1",
    "😀",
    "险 _",
    "ta_sa",
    " sorisso ",
    "odontu",
    "alfs",
    "xyzzyx",
    "orris",
    "ltdaa",
]
REGIONS = [
    None,
    "4",
    " 03",
    "-4.9",
    ".5",
    "4,5",
    "todas",
    str(2**63),
    f"{2**63 - 1}.9",
    str(-(2**63)),
]
TIMESTAMPS = [
    datetime(2022, 1, 1) + timedelta(days=days, hours=days % 5)
    for days in range(0, 1200, 90)
]

BASE_URL = "https://dados.example"
URLS = [
    f"{BASE_URL}/",
    f"{BASE_URL}/demonstracoes_contabeis/",
    *(f"{BASE_URL}/demonstracoes_contabeis/{year}/" for year in range(2022, 2027)),
    f"{BASE_URL}/demonstracoes_contabeis/2024/index.html?ordem=1",
    f"{BASE_URL}/operadoras_ativas/",
    "https://espelho.example/x/operadoras_ativas/",
    "https://espelho.example/x/demonstracoes_contabeis/2024/",
    "https://solto.example",
]
HREFS = [
    "a.zip",
    "b.zip",
    "./c.zip",
    "../d.zip",
    "/e/../f.zip",
    "//cdn.example/g.zip",
    "A.ZIP",
    "h.csv",
    "i.csv",
    "a.zip?v=1",
    "a.zip#topo",
    "baixar?f=/j.zip",
    "k%20l.zip",
    "m&amp;n.zip",
    "o&#46;zip",
    "p&eacute;.csv",
    "q&#x1F600;.csv",
    "",
    "#topo",
    "?ordem=1&amp;x=2",
    ".",
    "..",
    "../../../..",
    "mailto:dados@dados.example",
    "demonstracoes_contabeis/",
    "2024/#a",
    "../2025/",
    *URLS[-4:-1],
]
ANCHORS = [
    '<a href="{}">x</a>',
    "<A class=a HREF='{}'><b>x</b></A >",
    '<a title="a > b" data-href="z.zip"\n href = "{}">x</a>',
    '<a href="{}">never closed',
    '<!-- <a href="{}">x</a> -->',
    "<script>let a = '<a href=\"{}\">x</a>';</script>",
    '<link href="{}"><abbr href="z.zip">x</abbr>',
    '<a name="{}"></a>',
    "<img alt='<a href=\"{}\">'>",
]
ANCHOR_TRAILING_TEXTS = [
    "   -",
    " 2023-05-08 16:03   10",
    "  2024-05-08 16:03 20",
    " 2024-02-30 10:00 30",
    "2025-01-01 00:00 40",
    " 2025-01-01 00:00 1.2M",
    " 2022-01-01 00:00  10 ",
]


def generate_tables(seed: int = 1) -> dict[str, list[dict]]:
    random = Random(seed)
    return {
        "ledger_lines": _generate_ledger(random),
        "insurer_registry": [
            _generate_registry_row(random) | {"id": id}
            for id in [*range(-2, 90, 2), 2**40]
        ],
        "registry_updates": [
            _generate_registry_update(random, seq)
            for seq in random.sample(range(1000), 200)
        ],
        "ledger_archives": _generate_archives(random),
        "registry_files": _generate_registry_files(random),
        "listing_pages": [_generate_page(random, fetch_id) for fetch_id in range(70)],
        "held_files": _generate_held_files(random),
        "search_requests": _generate_requests(random),
    }


def _sample_with_edge_cases(random: Random, typical_values: list, edge_cases: list):
    return random.choice(edge_cases if random.random() < 0.15 else typical_values)


def _generate_ledger_row(random: Random) -> dict:
    return make_ledger_row(
        _sample_with_edge_cases(random, DATES, EDGE_CASE_DATES),
        _sample_with_edge_cases(random, KEYS[:1] * 6 + KEYS, EDGE_CASE_KEYS),
        _sample_with_edge_cases(random, AMOUNTS, EDGE_CASE_AMOUNTS),
        _sample_with_edge_cases(random, AMOUNTS, EDGE_CASE_AMOUNTS),
        _sample_with_edge_cases(random, ACCOUNTS, EDGE_CASE_ACCOUNTS),
        _sample_with_edge_cases(random, DESCRIPTIONS, EDGE_CASE_DESCRIPTIONS),
        source_file=f"{random.randrange(8)}.zip",
        loaded_at=random.choice(TIMESTAMPS[-4:-1]),
    )


def _generate_ledger(random: Random) -> list[dict]:
    rows = [_generate_ledger_row(random) for _ in range(4000)]
    null_balance_rows = [
        make_ledger_row("2024-12-01", "777", "1", None),
        make_ledger_row("2024-12-01", None, None, None),
    ]
    balance_sheet_rows = [
        make_ledger_row("2024-10-01", key, "0", closing_balance, account, "PATRIMONIAL")
        for key, *closing_balances in [
            ("001", "5", "5,00"),
            ("002", "5", "4,99"),
            ("003", "5", None),
        ]
        for account, closing_balance in zip("12", closing_balances)
    ]
    return rows + random.choices(rows, k=300) + null_balance_rows + balance_sheet_rows


def _generate_registry_row(random: Random) -> dict:
    edge_case_numbers = [
        None,
        "",
        "nan",
        "None",
        " 123 ",
        "123.0",
        "123.00",
        "0123",
        "1" * 18,
        "12-3",
        "5\t",
    ]
    return {
        "registro_ans": _sample_with_edge_cases(
            random, KEYS[2:] + [str(n) for n in range(100, 140)], EDGE_CASE_KEYS
        ),
        "cnpj": _sample_with_edge_cases(
            random, [str(n) for n in range(200)], edge_case_numbers
        ),
        "razao_social": random.choice(NAMES),
        "nome_fantasia": random.choice(NAMES),
        "modalidade": random.choice(
            [None, "Cooperativa", "Seguradora", "NÃO INFORMADO"]
        ),
        "logradouro": random.choice(
            [None, "", 'Rua A; 1\r\nsala "2"', "Rua\x01/\\" + "b" * 5000]
        ),
        "cidade": random.choice([None, "Vila", " São João "]),
        "uf": random.choice([None, "", "SP", "sp", "RJ"]),
        "cep": random.choice(edge_case_numbers),
        "telefone": random.choice(edge_case_numbers),
        "fax": random.choice(edge_case_numbers),
        "endereco_eletronico": _sample_with_edge_cases(
            random, [None, " "], ["a@b.example", " A@B.example", "003"]
        ),
        "regiao_de_comercializacao": random.choice(REGIONS),
        "data_registro_ans": random.choice([None, "2001-02-03"]),
    }


def _generate_registry_update(random: Random, seq: int) -> dict:
    return {
        "seq": seq,
        "changed_at": _sample_with_edge_cases(
            random, TIMESTAMPS, [None, datetime(2024, 10, 1)]
        ),
        "id": _sample_with_edge_cases(random, [2] * 8 + list(range(16)), [None, 500]),
        "registro_ans": _sample_with_edge_cases(random, KEYS, EDGE_CASE_KEYS),
        "razao_social": _sample_with_edge_cases(random, [None, "ALFA"], NAMES),
        "nome_fantasia": _sample_with_edge_cases(random, [None], NAMES),
        "uf": _sample_with_edge_cases(random, [None], ["SP", ""]),
        "telefone": random.choice([None, " 123 "]),
        "site": random.choice([None, "alfa.example"]),
    }


def _generate_delimited_file(
    random: Random, columns: tuple[str, ...], make_row
) -> bytes:
    header = random.sample(columns, len(columns) - random.choice([0, 0, 1]))
    header += _sample_with_edge_cases(
        random, [[]], [["Nota.Interna"], ["id", "source_file"], [""], [header[0]]]
    )
    quote_all = random.random() < 0.4

    def format_record(fields: list[str | None]) -> str:
        values = [
            random.choice(["", "NA", "null"]) if field is None else field
            for field in fields
        ]
        return ";".join(
            (
                '"' + value.replace('"', '""') + '"'
                if quote_all or set(value) & set(';"\n')
                else value
            )
            for value in values
        )

    records = [
        format_record(
            [
                random.choice([name, name.upper(), f" {name.title()} "])
                for name in header
            ]
        )
    ]
    for _ in range(random.choice([0, 5, 30, 30])):
        row = make_row(random)
        fields = [row.get(name, "x") for name in header]
        records.append(
            format_record(
                _sample_with_edge_cases(
                    random, [fields], [fields[:2], [*fields, ""], [], [" "]]
                )
            )
        )
    text = random.choice(["\n", "\r\n"]).join(records)
    text += _sample_with_edge_cases(random, ["", "\n"], ['\n1;"cut\noff'])
    return text.encode(
        random.choice(["utf-8", "utf-8-sig", "latin-1"]), errors="replace"
    )


def _generate_archives(random: Random) -> list[dict]:
    def generate_member() -> tuple[str, bytes]:
        name = _sample_with_edge_cases(
            random, ["a.csv", "b.csv"], ["sub/a.csv", "../é.csv", "C.CSV", "leia.txt"]
        )
        return name, _sample_with_edge_cases(
            random,
            [_generate_delimited_file(random, LEDGER_COLUMNS, _generate_ledger_row)],
            [b"", b"\r\n"],
        )

    def generate_archive() -> bytes:
        return make_zip_archive(
            *(generate_member() for _ in range(random.randint(1, 3)))
        )

    valid_archive = make_zip_archive(
        ("a.csv", "reg_ans\n001\n"), ("b.txt", "intact"), compression=zipfile.ZIP_STORED
    )
    paths = [
        *(f"{number}.zip" for number in range(2, 30)),
        "x.ZIP",
        "old/x.zip",
        "x y+%é.zip",
    ]
    return [
        *(
            make_file_row(path, generate_archive(), random.choice(TIMESTAMPS[-2:]))
            for path in paths
        ),
        make_file_row("0.zip", valid_archive[:-30], TIMESTAMPS[-1]),
        make_file_row(
            "1.zip", valid_archive.replace(b"intact", b"broken"), TIMESTAMPS[-1]
        ),
        make_file_row("good.zip", valid_archive),
        make_file_row("copy.zip", valid_archive),
        make_file_row("nothing.zip", b""),
        make_file_row("hollow.zip", make_zip_archive()),
    ]


def _generate_registry_files(random: Random) -> list[dict]:
    paths = [
        *(f"{number}.csv" for number in range(20)),
        "x.CSV",
        "old/x.csv",
        "é.csv",
        "😀.csv",
    ]
    files = [
        make_file_row(
            path,
            _generate_delimited_file(random, REGISTRY_COLUMNS, _generate_registry_row),
        )
        for path in paths
    ]
    return [
        *files,
        make_file_row("nothing.csv", b""),
        make_file_row("cut.csv", 'uf;"cidade\nSP;Vila'),
        make_file_row("twice.csv", "UF; uf\nSP;RJ"),
        make_file_row("wider.csv", "Registro_ANS;Nota.Interna\n003;x"),
    ]


def _generate_page(random: Random, fetch_id: int) -> dict:
    lines = (
        random.choice(ANCHORS).format(random.choice(HREFS))
        + random.choice(ANCHOR_TRAILING_TEXTS)
        for _ in range(random.choice([0, 40, 80]))
    )
    return {
        "fetch_id": fetch_id,
        "url": random.choice(URLS),
        "fetched_at": random.choice(TIMESTAMPS[:4]),
        "http_status": _sample_with_edge_cases(random, [200], [None, 304, 400, 503]),
        "html": _sample_with_edge_cases(random, ["\n".join(lines)], [None]),
    }


def _generate_held_files(random: Random) -> list[dict]:
    return [
        {
            "file_name": name,
            "folder": folder,
            "size_bytes": random.choice([0, 10, 20]),
            "saved_at": random.choice(TIMESTAMPS),
        }
        for folder in ("demonstracoes_contabeis", "operadoras_ativas")
        for name in (
            "a.zip",
            "B.ZIP",
            "c.zip",
            "d.zip.tmp",
            "f.zip",
            "h.csv",
            "k%20l.zip",
        )
    ]


def _generate_requests(random: Random) -> list[dict]:
    start = datetime(2025, 3, 8, 22)
    rows = [
        {
            "request_id": request_id,
            "requested_at": start + timedelta(minutes=random.randrange(600)),
            "filtro": term,
        }
        for request_id, term in enumerate(
            SEARCH_TERMS + random.choices(SEARCH_TERMS[:8], k=160)
        )
    ]
    return rows + random.choices(rows, k=40)
