"""Synthetic input tables with deliberately malformed values and edge cases for testing the jobs."""

import random
from datetime import UTC, date, datetime, timedelta

from haulstats.operators.summary import CSV_HEADERS

BOM = "\N{BYTE ORDER MARK}"
SPACES = [chr(code) for code in range(0x3001) if chr(code).isspace()]
ROUTES = ["hub"] * 5 + [
    "1",
    "2",
    "3",
    "4",
    "5",
    "a_b",
    "a",
    "",
    " 1",
    "\N{DELIVERY TRUCK}",
]
DATES = [str(date(2023, 9, 1) + timedelta(days=3 * step)) for step in range(60)]
BAD_DATES = [
    "",
    "b_c",
    "c",
    "2023-02-30",
    "2023-9-1",
    "0000-01-01",
    "0001-01-01",
    "1582-10-10",
    "2023-09-01\n",
]
TYPES = (
    ["van"] * 8
    + ["truck"] * 3
    + ["", "Van", "40t/N3", "null", "\xe9", "e\N{COMBINING ACUTE ACCENT}", "x" * 300]
)
GROUPS = ["<50"] * 5 + ["<300", "<300", ">300", "", "< 50", " ", "a b "]
EDGE_CASE_NUMBERS = ["", " 5 ", "5.", ".5", "+1e2", "-3", "1E-2"]
EDGE_CASE_NUMBERS += ["1,5", "3 kg", "NaN", "inf", "1e38", "1d", "\t5", "5\n", "."]
EDGE_CASE_INTEGERS = [
    "",
    "+7",
    "007",
    " -3 ",
    "2.0",
    "1e2",
    "1_0",
    "\N{ARABIC-INDIC DIGIT THREE}",
    "9223372036854775808",
]
EDGE_CASE_DURATIONS = [
    "25:10",
    "1:75",
    "-1:30",
    " 1 : 5 ",
    "90",
    "1:",
    "1:30:00",
    "1.5:0",
    "99999999:0",
    "1:30\n",
]
EDGE_CASE_CELLS = [
    'say "5"',
    "a,b",
    "two\nlines",
    "cr\rlf\r\nend",
    "\\",
    '\\"',
    " ",
    "#1",
    f"{BOM}1",
    '"',
    "\0x\0y",
]
EDGE_CASE_FIELDS = [
    "junk",
    "",
    "a=b=c",
    "svoris==1",
    "=1",
    "Svoris=4",
    "note={x}",
    "note=}",
    "note=a}}b",
    "a svoris=9",
]


def generate_edge_case_rows(seed: int = 7) -> dict[str, list[tuple]]:
    generator = _EdgeCaseGenerator(seed)
    return {
        "stop_log": generator.stop_log(),
        "stop_history": generator.stop_history(),
        "route_summary": generator.route_summary(),
        "summary_lines": generator.summary_lines(),
        "text_lines": generator.text_lines(),
        "number_lines": generator.number_lines(),
    }


class _EdgeCaseGenerator(random.Random):
    def mostly(self, default, edge_cases, edge_case_rate=0.12):
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def ids(self, count):
        """Return unique, shuffled, non-contiguous IDs of both signs, including the int64 minimum and maximum."""
        return self.sample(
            [-(2**63), 2**63 - 1, *self.sample(range(-count, 9 * count), count - 2)],
            count,
        )

    def instant(self):
        return datetime(2023, 9, 1, tzinfo=UTC) + timedelta(
            days=self.randrange(0, 180, 20), hours=self.randrange(24)
        )

    def day(self):
        return self.mostly(self.choice(DATES), BAD_DATES)

    def number(self):
        return self.mostly(f"{self.uniform(0, 400):.2f}", EDGE_CASE_NUMBERS)

    def record(self):
        fields = [
            f"marsrutas={self.choice(ROUTES)}",
            f"sustojimo data={self.day()}",
            f"Masinos tipas={self.choice(TYPES)}",
            f"svoris={self.mostly(self.number(), ['{{4', '1}}2', '{}}{5'], 0.03)}",
            f"siuntu skaicius={self.mostly(self.randrange(9), EDGE_CASE_INTEGERS)}",
            f"svorio grupe={self.choice(GROUPS)}",
        ]
        extras = [
            f"svoris={self.number()}",
            f"marsrutas={self.choice(ROUTES)}",
            *self.sample(EDGE_CASE_FIELDS, 2),
        ]
        fields = [f for f in fields if self.random() > 0.02] + [
            f for f in extras if self.random() < 0.1
        ]
        return "{{" + "}{".join(self.sample(fields, len(fields))) + "}}"

    def stop_log(self):
        lines = []
        for _ in range(500):
            line = "".join(self.record() for _ in range(self.randint(1, 5)))
            space = self.choice(SPACES)
            truncated = line[: self.randrange(len(line))]
            malformed_lines = [
                "",
                " ",
                "{{}",
                "{{}}",
                truncated,
                space + line,
                line + space,
                BOM + line,
            ]
            lines.append(self.mostly(line, malformed_lines + lines[-3:], 0.25))
        return [
            (
                line_id,
                self.mostly(f"depot/{self.randrange(200)}.txt", ["hub.txt"], 0.33),
                self.instant(),
                line,
            )
            for line_id, line in zip(self.ids(len(lines)), lines)
        ]

    def stop_history(self):
        edge_case_weights = [
            None,
            0.0,
            -0.0,
            -2.5,
            50.0,
            300.0,
            float("nan"),
            float("inf"),
            float("-inf"),
        ]
        rows = [
            (
                stop_id,
                self.mostly(self.choice(ROUTES), [None], 0.03),
                self.mostly(self.day(), [None], 0.03),
                self.mostly(self.choice(TYPES), [None], 0.03),
                self.mostly(round(self.expovariate(0.02), 2), edge_case_weights),
                self.mostly(self.randint(1, 9), [None, 0, -11]),
                self.mostly(self.choice(GROUPS), [None], 0.03),
                self.instant(),
            )
            for stop_id in self.ids(2500)
        ]
        return rows + self.sample(rows, 100) + [rows[0]] * 40

    def summary_cells(self):
        duration = self.mostly(
            f"{self.randrange(12)}:{self.randrange(60):02}", EDGE_CASE_DURATIONS
        )
        weight, cost = (
            self.mostly(self.number(), EDGE_CASE_CELLS, 0.05) for _ in range(2)
        )
        cells = [
            self.choice(ROUTES),
            self.day(),
            self.choice("12"),
            self.number(),
            weight,
            duration,
            cost,
        ]
        return [self.mostly(cell, [None], 0.04) for cell in cells]

    def route_summary(self):
        rows = [self.summary_cells() for _ in range(900)]
        colliding_keys = [("a_b", "c"), ("a", "b_c"), ("z", "z"), ("z", "z")]
        rows += rows[:20] + [[route, day, *[None] * 5] for route, day in colliding_keys]
        return [
            (row_id, *row, self.instant())
            for row_id, row in zip(self.ids(len(rows)), rows)
        ]

    def csv_line(self, cells):
        texts = [cell or "" for cell in cells]
        quoted = ['"' + text.replace('"', '""') + '"' for text in texts]
        return ",".join(
            q if "," in t or '"' in t else self.mostly(t, [q])
            for t, q in zip(texts, quoted)
        )

    def summary_lines(self):
        known_headers, lines = list(CSV_HEADERS.values()), []
        for file_number in range(25):
            header = self.sample(
                [*known_headers, "m", "remark", "M"], self.randint(8, 10)
            )
            texts = [
                *self.sample(["", "  "], self.randrange(3)),
                self.choice(["", BOM]) + self.csv_line(header),
            ]
            for _ in range(self.choice([0, 5, 30])):
                values = dict(zip(known_headers, self.summary_cells()))
                cells = [values.pop(name, "other, text") for name in header]
                texts.append(
                    self.csv_line(
                        self.mostly(cells, [cells[:4], [*cells, "surplus"], []])
                    )
                )
            lines += [
                (f"fix/{file_number}.csv", self.instant(), text) for text in texts
            ]
        return [
            (line_id, *line)
            for line_id, line in zip(sorted(self.ids(len(lines))), lines)
        ][::-1]

    def text_lines(self):
        words = ["the"] * 5 + [
            "b",
            "B",
            "b,",
            "a\N{ZERO WIDTH SPACE}b",
            BOM,
            "\N{DELIVERY TRUCK}",
            "null",
            "\0",
        ]
        lines = ["", "b", "b ", "B", *SPACES]
        for _ in range(200):
            sampled = (
                self.mostly(self.choice(words), [str(self.randrange(999))])
                for _ in range(self.randrange(40))
            )
            lines.append(
                "".join(word + self.mostly(" ", SPACES, 0.4) for word in sampled)
            )
        return list(zip(self.ids(len(lines)), lines))

    def number_lines(self):
        bounds = [
            sign * (limit + step)
            for sign in (1, -1)
            for limit in (2**63, 2**63 // 100)
            for step in (-1, 0, 1)
        ]
        lines = [
            *EDGE_CASE_INTEGERS,
            *EDGE_CASE_NUMBERS,
            *map(str, [*bounds, *range(-5, 6), 3, 42]),
            "0" * 30 + "1",
        ]
        return list(zip(self.ids(len(lines)), lines))
