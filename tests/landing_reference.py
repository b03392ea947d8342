"""A plain-Python reading of landed files, used to check the Spark record parser: each file's
lines joined by LF and parsed with the standard ``csv`` module."""

import collections
import csv
import io

NAMES = ["IdentifiantClient", "Nom", "Prenom", "Adresse", "DateDeSouscription"]


def files_of(lines):
    files = collections.defaultdict(list)
    for fp, no, line in lines:
        files[fp].append((no, line))
    return {fp: [l for _, l in sorted(ls)] for fp, ls in files.items()}


def records(file_lines):
    """(first line number, record text) pairs, header included; a final CR and a leading
    byte-order mark are dropped, empty lines outside quotes skipped."""
    phys = [l[:-1] if l.endswith("\r") else l for l in file_lines]
    if phys and phys[0].startswith("\ufeff"):
        phys[0] = phys[0][1:]
    out, cur, start, inq = [], None, None, False
    for i, t in enumerate(phys, start=1):
        if not inq:
            if t == "":
                continue
            cur, start = [t], i
        else:
            cur.append(t)
        if t.count('"') % 2:
            inq = not inq
        if not inq:
            out.append((start, "\n".join(cur)))
            cur = None
    if cur is not None:
        out.append((start, "\n".join(cur)))
    return out


def fields(record, delimiter):
    """Fields as text; an empty unquoted field is None, ``""`` is empty text."""
    row = next(csv.reader(io.StringIO(record), delimiter=delimiter, strict=False), [])
    out, pos = [], 0
    for value in row:
        out.append(value)
    quoted_empty = set()
    # Mark quoted empty fields: walk the raw record once.
    i, n, idx, in_q, field_start = 0, len(record), 0, False, True
    while i < n:
        ch = record[i]
        if field_start and ch == '"' and record[i:i + 2] == '""' and (i + 2 == n or record[i + 2] == delimiter):
            quoted_empty.add(idx)
        field_start = False
        if ch == '"':
            in_q = not in_q
        elif ch == delimiter and not in_q:
            idx += 1
            field_start = True
        i += 1
    return [None if (v == "" and k not in quoted_empty) else v for k, v in enumerate(out)]


def parse(lines):
    """{(file_path, line_no): (header, fields)} for every record after each file's header."""
    result = {}
    for fp, ls in files_of(lines).items():
        recs = records(ls)
        header = ls[0].rstrip("\r").lstrip("\ufeff") if ls else ""
        delim = ";" if ";" in header else ","
        for start, rec in recs:
            if start > 1:
                result[(fp, start)] = (header, delim, fields(rec, delim))
    return result
