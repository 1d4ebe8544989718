"""A small sequential dump reader used as the brute-force check of the Spark job."""

from __future__ import annotations

import re

HEAD = re.compile(r"^\s*(INSERT|REPLACE)\s+INTO\s+`([^`]+)`\s*(\([^)]*\))?\s*VALUES\s*(.*)$")
CREATE = re.compile(r"^\s*CREATE\s+TABLE\s+(?:IF\s+NOT\s+EXISTS\s+)?`([^`]+)`")
COLDEF = re.compile(r"^\s+`([^`]+)`\s+([A-Za-z]+)")


def _tuples(text: str):
    """Split text into tuple bodies, character by character."""
    out, i, n = [], 0, len(text)
    while i < n:
        if text[i] != "(":
            i += 1
            continue
        i += 1
        fields, cur, quoted = [], [], False
        while i < n:
            ch = text[i]
            if ch == "'":
                j = i + 1
                buf = []
                while j < n:
                    c = text[j]
                    if c == "\\" and j + 1 < n:
                        nxt = text[j + 1]
                        buf.append({"\\": "\\", "'": "'", "n": "\n", "r": "\r"}.get(nxt, "\\" + nxt))
                        j += 2
                    elif c == "'" and j + 1 < n and text[j + 1] == "'":
                        buf.append("'")
                        j += 2
                    elif c == "'":
                        break
                    else:
                        buf.append(c)
                        j += 1
                cur = ["".join(buf)]
                quoted = True
                i = j + 1
            elif ch == ",":
                fields.append(_value(cur, quoted))
                cur, quoted = [], False
                i += 1
            elif ch == ")":
                fields.append(_value(cur, quoted))
                i += 1
                break
            else:
                if not quoted:
                    cur.append(ch)
                i += 1
        out.append(fields)
    return out


def _value(cur, quoted):
    if quoted:
        return cur[0]
    t = "".join(cur).strip()
    return None if t.upper() == "NULL" else t


def parse(lines_by_file: dict[str, list[tuple[int, str]]]):
    rows = []
    for f, lines in lines_by_file.items():
        creates, table, ordinal, stmt = {}, None, 0, None
        for no, line in sorted(lines):
            m = CREATE.match(line)
            if m:
                table = m.group(1)
                creates[table] = []
                continue
            if table is not None:
                if re.match(r"^\s*\)", line):
                    table = None
                else:
                    c = COLDEF.match(line)
                    if c:
                        creates[table].append(c.group(1))
                continue
            h = HEAD.match(line)
            if h:
                cols = re.findall(r"`([^`]+)`", h.group(3) or "")
                stmt = (h.group(1).upper(), h.group(2), cols)
                text = h.group(4)
            elif stmt is not None and line.lstrip().startswith("("):
                text = line
            else:
                continue
            for values in _tuples(text):
                ordinal += 1
                verb, tbl, cols = stmt
                fields = values
                if cols and len(values) == len(cols):
                    fields = [values[cols.index(c)] if c in cols else None for c in creates.get(tbl, [])]
                rows.append((f, ordinal, no, tbl, verb, tuple(fields)))
    return rows
