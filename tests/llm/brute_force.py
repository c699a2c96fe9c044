"""Plain Python versions of the text jobs, for comparison on small tables."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sha256(value: str | bytes) -> str:
    return hashlib.sha256(value.encode() if isinstance(value, str) else value).hexdigest()


def benchmark_row(text: str | None, items: list[tuple[object, str | None]]) -> tuple:
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    words = word.findall((text or "").translate(ASCII_LOWER))
    hit, found = set(), set()
    for item_id, item in items:
        theirs = word.findall((item or "").translate(ASCII_LOWER))
        n = min(10, len(theirs))
        windows = {tuple(theirs[i : i + n]) for i in range(len(theirs) - n + 1)} if n else set()
        for i in range(len(words) - n + 1):
            if tuple(words[i : i + n]) in windows:
                hit.update(range(i, i + n))
                found.add(str(item_id))
    return len(words), len(hit), len(found), sha256(",".join(sorted(found))), bool(hit)


def quality_row(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    repeated = {i + k for i, window in enumerate(windows) if times[window] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed


def known_secrets(text: str | None) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the known forms: assignments, access keys and hexadecimal strings."""
    text = text or ""
    assign = r"""((?:(?:password|passwd|secret|token|api_?key)))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    keys = re.compile(assign.replace("(?:(?:", "(?i:(?:"), re.ASCII)
    spans = [(m.start(), 0, m.end()) for m in keys.finditer(text) if len(m[2]) >= 8]
    spans += [(m.start(), 1, m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    spans += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 32]
    return sorted(spans)


def secrets_row(text: str | None) -> tuple:
    spans = known_secrets(text)
    listed = ",".join(f"{('assign', 'access', 'hex')[kind]}:{start}:{end}" for start, kind, end in spans)
    return *(sum(kind == k for _, kind, _ in spans) for k in range(3)), sha256(listed)
