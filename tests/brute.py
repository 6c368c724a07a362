"""Plain-Python versions of the jobs, used to check the Spark plans on small inputs."""

from __future__ import annotations

import csv
import math
import re
import struct
from collections import defaultdict

DISALLOWED = re.compile(r"[^A-Za-z0-9 ,.\\\"']")
# Surrounding white space is ASCII white space, as in the Java patterns Spark runs.
DECIMAL = re.compile(r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$", re.ASCII)
SPECIAL = re.compile(r"^\s*[+-]?(nan|inf|infinity)\s*$", re.IGNORECASE | re.ASCII)


def clean(value):
    text = "None" if value is None else str(value)
    return DISALLOWED.sub("", text)


def to_float32(value):
    if value is None:
        return None
    if isinstance(value, float):
        number = value
    else:
        text = str(value)
        if not (DECIMAL.match(text) or SPECIAL.match(text)):
            return None
        number = float(text.strip(" \t\n\x0b\f\r"))
    if math.isnan(number):
        return float("nan")
    try:
        return struct.unpack("f", struct.pack("f", number))[0]
    except OverflowError:
        return math.copysign(float("inf"), number)


def to_double(value):
    if value is None:
        return None
    if isinstance(value, float):
        return value
    text = str(value)
    if not (DECIMAL.match(text) or SPECIAL.match(text)):
        return None
    return float(text.strip(" \t\n\x0b\f\r"))


def mean(values):
    present = [v for v in values if v is not None]
    if not present:
        return None
    if any(math.isnan(v) for v in present):
        return float("nan")
    return sum(present) / len(present)


def parse_landed(rows, kind):
    """rows: iterable of (path, line_no, line). Returns (names, types, typed rows)."""
    files = defaultdict(list)
    for path, line_no, line in rows:
        if path.startswith(f"landing/{kind}/"):
            files[path].append((line_no, line))
    names, parsed = None, []
    for path in sorted(files):
        lines = [text for _, text in sorted(files[path])]
        header = next(csv.reader([lines[0].rstrip("\r")], escapechar="\\"))
        names = names or header
        for text in lines[1:]:
            if text.endswith("\r"):
                text = text[:-1]
            if text == "":
                continue
            fields = next(csv.reader([text], escapechar="\\"))
            fields = (fields + [None] * len(header))[: len(header)]
            parsed.append([None if f == "" else f for f in fields])
    types = []
    for i in range(len(names or [])):
        values = [r[i] for r in parsed if r[i] is not None]
        types.append(_infer(values))
    typed = [[_cast(v, t) for v, t in zip(r, types)] for r in parsed]
    return names or [], types, typed


def _infer(values):
    if not values:
        return "string"
    ints = all(re.match(r"^[+-]?[0-9]+$", v) for v in values)
    if ints and all(-(2**31) <= int(v) < 2**31 for v in values):
        return "int"
    if ints and all(-(2**63) <= int(v) < 2**63 for v in values):
        return "bigint"
    if all(re.match(r"^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)$", v) for v in values):
        return "double"
    if all(v.lower() in ("true", "false") for v in values):
        return "boolean"
    return "string"


def _cast(value, type_name):
    if value is None:
        return None
    if type_name in ("int", "bigint"):
        return int(value)
    if type_name == "double":
        return float(value)
    if type_name == "boolean":
        return value.lower() == "true"
    return value


def gold(results, bio):
    """results: dicts with athlete_id, sport, medal; bio: dicts with athlete_id, sex, country_noc, height, weight."""
    by_id = defaultdict(list)
    for b in bio:
        if b["athlete_id"] is not None:
            by_id[b["athlete_id"]].append(b)
    groups = defaultdict(lambda: ([], []))
    for r in results:
        for b in by_id.get(r["athlete_id"], []) if r["athlete_id"] is not None else []:
            key = (r["sport"], r["medal"], b["sex"], b["country_noc"])
            groups[key][0].append(to_float32(b["weight"]))
            groups[key][1].append(to_float32(b["height"]))
    return {k: (mean(w), mean(h)) for k, (w, h) in groups.items()}


def topic_means(facts, bio):
    """facts: dicts with athlete_id (int or None), sport, medal, country_noc; bio: raw dicts."""
    by_id = defaultdict(list)
    for b in bio:
        if b["athlete_id"] is not None and b["height"] is not None and b["weight"] is not None:
            by_id[b["athlete_id"]].append(b)
    groups = defaultdict(lambda: ([], []))
    for r in facts:
        if r["athlete_id"] is None:
            continue
        for b in by_id.get(r["athlete_id"], []):
            key = (r["sport"], r["medal"], b["sex"], r["country_noc"])
            groups[key][0].append(to_double(b["height"]))
            groups[key][1].append(to_double(b["weight"]))

    def blank(v):
        return None if v is None or math.isnan(v) else v

    return {k: (blank(mean(h)), blank(mean(w))) for k, (h, w) in groups.items()}


def close(a, b, rel=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    if a == b:
        return True
    return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
