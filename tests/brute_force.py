"""Plain-Python statements of the rules the Spark jobs implement, for comparison."""

from __future__ import annotations

import math
import re
from decimal import Decimal

WHOLE = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)")
NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity")
SEPARATOR = re.compile(r"[^A-Za-z0-9_]")


def whole_units(text):
    if text is None or not WHOLE.fullmatch(text):
        return None
    head = text.split(".", 1)[0]
    digits = head.lstrip("+-")
    if not digits:
        return 0
    value = int(head)
    return value if -(2**31) <= value < 2**31 else None


def tokens(text):
    if text is None:
        return []
    if text == "":
        return [""]
    body = re.sub(r"[^A-Za-z0-9_]+\Z", "", text)
    if body == "":
        return []
    return SEPARATOR.split(body)


def decode(value, sep=":", order=("key", "commune", "amount", "beneficiary")):
    """(fields, error) of one message."""
    if value is None:
        return None, "null_message"
    parts = value.split(sep, 3)
    if len(parts) < 4:
        return None, "field_count"
    fields = dict(zip(order, parts))
    amount = fields["amount"].strip(" \t\n\r\x0b\x0c")
    if not NUMBER.fullmatch(amount):
        return None, "bad_amount"
    fields["amount"] = float(amount)
    return fields, None


def java_double_text(x: float) -> str:
    """The JVM's shortest text for a double: 41.5, 1234.56, 1.2345678E7."""
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    magnitude = abs(x)
    if magnitude != 0 and (magnitude < 1e-3 or magnitude >= 1e7):
        sign, digits, exp = Decimal(repr(x)).as_tuple()
        digits = list(digits)
        while len(digits) > 1 and digits[-1] == 0:
            digits.pop()
            exp += 1
        power = exp + len(digits) - 1
        mantissa = str(digits[0]) + "." + ("".join(map(str, digits[1:])) or "0")
        return ("-" if sign else "") + mantissa + "E" + str(power)
    text = repr(x)
    if "e" in text:
        text = format(Decimal(text), "f")
    if "." not in text:
        text += ".0"
    return text


def split_line(text, sep=";"):
    """Field values of a delimited line under the export quoting rules."""
    fields = []
    i, n = 0, len(text)
    while True:
        if i < n and text[i] == '"':
            j, buf = i + 1, []
            while j < n:
                if text[j] == '"':
                    if j + 1 < n and text[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    j += 1
                    break
                buf.append(text[j])
                j += 1
            k = text.find(sep, j)
            k = n if k == -1 else k
            buf.append(text[j:k])
            fields.append("".join(buf))
            i = k
        else:
            k = text.find(sep, i)
            k = n if k == -1 else k
            field = text[i:k]
            fields.append(field if field != "" else None)
            i = k
        if i >= n:
            break
        i += 1
        if i == n:
            fields.append(None)
            break
    return fields


EXPORT_NAMES = {
    "CODE POSTAL DE LA COMMUNE DE RESIDENCE": "postal_code",
    "NOM PRENOM OU RAISON SOCIALE": "beneficiary",
    "LIBELLE DE LA COMMUNE DE RESIDENCE": "commune",
    "MONTANT TOTAL": "amount",
}
PAYMENT_COLUMNS = ("postal_code", "beneficiary", "commune", "amount")


def parse_exports(lines, more=()):
    """(rows, report, rejects) of export lines given as (file_name, line_no, line).

    ``more`` names further columns by (header, column), added to the rows in that order.
    """
    headers, columns = EXPORT_NAMES | dict(more), (*PAYMENT_COLUMNS, *dict(more).values())
    files = {}
    for name, number, line in lines:
        files.setdefault(name, {})[number] = line
    rows, report, rejects = [], [], []
    for name, numbered in files.items():
        if 1 not in numbered:
            continue

        def strip_cr(text):
            return text[:-1] if text.endswith("\r") else text

        header = strip_cr(numbered[1])
        header = header[1:] if header.startswith("\ufeff") else header
        names = [(field or "").strip().upper() for field in split_line(header)]
        positions = {}
        for i, field in enumerate(names):
            if field in headers and headers[field] not in positions:
                positions[headers[field]] = i
        counts = {"data": 0, "blank": 0, "repeat": 0, "short": 0, "long": 0}
        for number in sorted(numbered):
            if number == 1:
                continue
            text = strip_cr(numbered[number])
            if text == "":
                counts["blank"] += 1
                continue
            if (text[1:] if text.startswith("\ufeff") else text) == header:
                counts["repeat"] += 1
                continue
            fields = split_line(text)
            counts["data"] += 1
            if len(fields) != len(names):
                reason = "short" if len(fields) < len(names) else "long"
                counts[reason] += 1
                rejects.append((name, number, numbered[number], reason, len(fields)))
            rows.append(
                (name, number)
                + tuple(
                    fields[positions[c]] if c in positions and positions[c] < len(fields) else None
                    for c in columns
                )
            )
        report.append(
            (name, positions.keys() >= set(PAYMENT_COLUMNS), counts["data"], counts["blank"], counts["repeat"],
             counts["short"], counts["long"])
        )
    return rows, report, rejects
