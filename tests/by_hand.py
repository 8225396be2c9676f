"""Naive pure-Python reference implementations for logic that has no reference SQL query."""

import math
import re
from collections.abc import Iterable
from datetime import datetime

import numpy as np

from cartlens.functions.text import WHITE_SPACE
from cartlens.schemas import RAW_FIELDS


def strip(text: str | None) -> str | None:
    return text.strip(WHITE_SPACE) if text else None


def parse_number(text: str | None) -> float | None:
    if not re.fullmatch(r"[-+.eE0-9]+", strip(text) or ""):
        return None
    try:
        value = float(text)
    except ValueError:
        return None
    return value if math.isfinite(value) else None


def time(text: str | None) -> datetime | None:
    format_mask = re.sub("[0-9]", "9", strip(text) or "").replace(" ", "T")
    if (
        not re.fullmatch(r"9999-99-99(T99:99:99(\.9{1,6})?)?", format_mask)
        or strip(text)[11:13] == "24"
    ):
        return None
    try:
        return datetime.fromisoformat(strip(text))
    except ValueError:
        return None


def parse_csv_records(text: str) -> list[list[str]]:
    """Parse CSV text one character at a time into a list of cells per record."""
    records = []
    cells = []
    cell = ""
    state = "fresh"
    position = 0
    while position < len(text):
        char = text[position]
        pair = text[position : position + 2]
        position += 1
        if state == "quoted":
            if pair == '""':
                cell, position = cell + '"', position + 1
            elif char == '"':
                state = "plain"
            else:
                cell += char
        elif char == '"' and state == "fresh":
            state = "quoted"
        elif char == ",":
            cells, cell, state = [*cells, cell], "", "fresh"
        elif char == "\n" or pair == "\r\n":
            if cells or state != "fresh":
                records.append([*cells, cell])
            cells, cell, state = [], "", "fresh"
        else:
            cell, state = cell + char, "plain"
    return [*records, [*cells, cell]] if cells or state != "fresh" else records


def parse_csv_dicts(text: str) -> list[dict[str, str]]:
    """Parse CSV records into dicts keyed by column name. Duplicate headers use the first column."""
    header, *records = parse_csv_records(text) or [[]]
    return [
        {name: record[header.index(name)] for name in header[: len(record)]}
        for record in records
    ]


def parse_landed_files(
    files: Iterable[tuple[str, str]],
) -> tuple[list[tuple], list[tuple]]:
    """Return the well-formed raw records, and the file name and record number of malformed ones."""
    valid, malformed = [], []
    for file_name, text in files:
        header, *records = parse_csv_records(text) or [[]]
        for record_number, (record, cells) in enumerate(
            zip(records, parse_csv_dicts(text)), start=1
        ):
            if len(record) == len(header):
                valid.append(
                    (
                        file_name,
                        record_number,
                        *[cells.get(field) or None for field in RAW_FIELDS],
                    )
                )
            else:
                malformed.append((file_name, record_number))
    return valid, malformed


def groups(edges: Iterable[tuple]) -> set[frozenset]:
    """Return the connected components of a graph."""
    component_by_node = {}
    for edge in edges:
        smaller, larger = sorted(
            (component_by_node.setdefault(node, {node}) for node in edge), key=len
        )
        if smaller is not larger:
            larger |= smaller
            component_by_node |= dict.fromkeys(smaller, larger)
    components = {id(component): component for component in component_by_node.values()}
    return set(map(frozenset, components.values()))


def page_rank(nodes: list, transition_counts: dict[tuple, int]) -> dict:
    """Compute PageRank as the random walk's distribution after 1,000 steps."""
    counts = np.array(
        [[transition_counts.get((src, dst), 0) for dst in nodes] for src in nodes],
        dtype=float,
    )
    counts[counts.sum(axis=1) == 0] = 1
    transition_matrix = 0.85 * counts / counts.sum(axis=1, keepdims=True) + 0.15 / len(
        nodes
    )
    return dict(zip(nodes, np.linalg.matrix_power(transition_matrix, 1000)[0].tolist()))


def area_under_curve(scores: Iterable[float], labels: Iterable[bool]) -> float:
    scores = np.array(list(scores), dtype=float)
    labels = np.array(list(labels))
    score_diffs = scores[labels][:, None] - scores[~labels][None, :]
    return float(((score_diffs > 0) + (score_diffs == 0) / 2).mean())
