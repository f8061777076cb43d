"""A plain-Python reading of flight-log files, written independently of Spark.

It follows the file rules line by line with the standard ``csv`` module and is
the brute-force reference for the Spark log jobs.
"""

from __future__ import annotations

import csv
import hashlib
import io
from datetime import datetime

from hoverline.schemas import LOG_COLUMNS


def lines_of(content: bytes) -> list[str] | None:
    text = content.decode("utf-8", errors="replace")
    if text.startswith("\ufeff"):
        text = text[1:]
    if text == "":
        return None
    return [line[:-1] if line.endswith("\r") else line for line in text.split("\n")]


def fields(line: str) -> list[str]:
    return next(csv.reader(io.StringIO(line)))


def _item(colors: str | None, i: int) -> str | None:
    if colors is None:
        return None
    inner = colors.strip()
    if inner.startswith("["):
        inner = inner[1:]
    if inner.endswith("]"):
        inner = inner[:-1]
    parts = inner.split(",")
    if i >= len(parts):
        return None
    item = parts[i].strip().strip("'\"")
    return item or None


def scan(files) -> list[tuple]:
    """Rows of (path, line_no, 22 log cells) for every fitting data line."""
    out = []
    for path, content in files:
        lines = lines_of(content)
        if lines is None:
            continue
        names = fields(lines[0]) if lines[0] != "" else [""]
        for no, line in enumerate(lines[1:], start=1):
            if line == "":
                continue
            cells = fields(line)
            if len(cells) != len(names):
                continue
            row = {}
            for n, v in zip(names, cells):
                row.setdefault(n, v if v != "" else None)
            if row.get("front_range_cm") is None and "front_range" in row:
                row["front_range_cm"] = row["front_range"]
            if "colors" in row:
                row.setdefault("color_front", None)
                row.setdefault("color_back", None)
                if row["color_front"] is None:
                    row["color_front"] = _item(row["colors"], 0)
                if row["color_back"] is None:
                    row["color_back"] = _item(row["colors"], 1)
            out.append((path, no, *[row.get(c) for c in LOG_COLUMNS]))
    return out


def number(cell: str | None) -> float | None:
    """A cell as a double; null when it is empty or not a decimal number."""
    try:
        return float(cell)
    except (TypeError, ValueError):
        return None


def converted(files) -> list[tuple]:
    """Rows of (path, flight name, 0-based row, 22 typed cells)."""
    text = ("ts_iso", "state", "color_front", "color_back")
    return [(path, path.rsplit("/", 1)[-1].removesuffix(".csv"), no - 1,
             *[v if c in text else number(v) for c, v in zip(LOG_COLUMNS, cells)])
            for path, no, *cells in scan(files)]


def messages(files) -> list[tuple]:
    """Rows of (path, line_no, epoch seconds, height, pitch, roll, yaw, battery)."""
    out = []
    for path, no, *cells in scan(files):
        row = dict(zip(LOG_COLUMNS, cells))
        try:
            at = datetime.fromisoformat(row["ts_iso"]).timestamp()
        except (TypeError, ValueError):
            at = None
        out.append((path, no, at, *[number(row[c]) for c in (
            "height_cm", "angle_pitch_deg", "angle_roll_deg", "angle_yaw_deg", "battery_percent")]))
    return sorted(out, key=lambda row: row[:2])


def problems(files) -> list[tuple]:
    out = []
    for path, content in files:
        lines = lines_of(content)
        if lines is None:
            out.append((path, "empty"))
            continue
        if not lines[0].startswith("ts_iso,"):
            out.append((path, "bad_header"))
            continue
        data = [line for line in lines[1:] if line != ""]
        if not data:
            out.append((path, "header_only"))
        elif any(len(fields(line)) != len(fields(lines[0])) for line in data):
            out.append((path, "ragged"))
    return out


def duplicates(files) -> list[tuple]:
    groups: dict[bytes, list[str]] = {}
    sizes = {}
    for path, content in files:
        if content:
            groups.setdefault(content, []).append(path)
            sizes[path] = len(content)
    out = []
    for paths in groups.values():
        if len(paths) >= 2:
            canon = min(paths, key=lambda p: p.encode("utf-8"))
            out += [(p, canon, len(paths), sizes[p]) for p in paths]
    return out


def digest(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()
