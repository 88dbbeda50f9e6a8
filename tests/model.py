"""A small plain-Python model of the index and the search, written from the
rules alone, used as a brute-force check of the Spark jobs on small inputs.

It parses lines with Python's own XML parser, so it is independent of the
regular expressions and of ``from_xml`` in the library.
"""

from __future__ import annotations

import re
import xml.etree.ElementTree as ET
from collections import defaultdict

import pyarrow.parquet as pq

_WS = re.compile(r"^[ \t\r\n\x0b\x0c]+")


def read_lines(path: str) -> list[str]:
    return pq.read_table(path).column("value").to_pylist()


def row_lines(lines):
    out = []
    for v in lines:
        s = _WS.sub("", v)
        if len(s.encode("utf-8")) > 9 and s.startswith("<row Id="):
            out.append(s)
    return out


def parse(lines):
    """(well-formed attribute dicts, malformed lines)."""
    good, bad = [], []
    for s in row_lines(lines):
        try:
            e = ET.fromstring(s)
        except ET.ParseError:
            bad.append(s)
            continue
        if e.tag != "row" or len(e) or (e.text or "").strip():
            bad.append(s)
            continue
        good.append(dict(e.attrib))
    return good, bad


def _int(v):
    return None if v is None else int(v)


def tallies(votes, accept_votes="as_downvote"):
    t = defaultdict(lambda: [0, 0, 0])
    for v in votes:
        typ = v.get("VoteTypeId")
        if typ not in ("1", "2", "3"):
            continue
        c = t[_int(v.get("PostId"))]
        if typ == "2":
            c[0] += 1
        elif typ == "3" or accept_votes == "as_downvote":
            c[1] += 1
        else:
            c[2] += 1
    return t


def split_tags(text):
    return [p[1:] for p in text.split(">") if len(p) >= 2 and p[0] == "<"]


def scored_posts(posts, votes, accept_votes="as_downvote"):
    questions = [p for p in posts if p.get("PostTypeId") == "1" and p.get("Tags") is not None]
    by_id = defaultdict(list)
    for q in questions:
        by_id[_int(q["Id"])].append(q)
    rows = []
    for a in posts:
        if a.get("PostTypeId") == "2" and a.get("ParentId") is not None:
            for q in by_id.get(_int(a["ParentId"]), []):
                rows.append((_int(a["Id"]), "2", _int(a.get("OwnerUserId")), q["Tags"]))
    rows += [(_int(q["Id"]), "1", _int(q.get("OwnerUserId")), q["Tags"]) for q in questions]
    t = tallies(votes, accept_votes)
    out = []
    for pid, typ, owner, tags in rows:
        if owner is None or pid not in t:
            continue
        up, down, acc = t[pid]
        score = 5 * up - 2 * down if typ == "1" else 10 * up - 2 * down + 15 * acc
        out.append((pid, typ, owner, tags, score))
    return out


def tag_scores(scored):
    s = defaultdict(int)
    for _, _, owner, tags, score in scored:
        for tag in split_tags(tags):
            s[(tag, owner)] += score
    return s


def ranks(scores):
    by_tag = defaultdict(list)
    for (tag, user), score in scores.items():
        by_tag[tag].append((score, user))
    out = {}
    for tag, users in by_tag.items():
        users.sort(reverse=True)
        n = len(users)
        for i, (score, user) in enumerate(users, start=1):
            out[(tag, user)] = (score, i, n, (n - i + 1) * 100.0 / n)
    return out


def profiles(users, spec):
    out = {}
    for u in users:
        rec = {}
        for line in spec:
            name, code, default = (line.split(":", 2) + ["", ""])[:3]
            v = u.get(name)
            rec[name] = (int(v) if v is not None else int(default or 0)) if code == "I" else (v if v is not None else default)
        out[rec["Id"]] = rec
    return out


def search(tags, rank_table, profile_table, k=5, top_n=100):
    """[(position, user_id, match_score)] for one ordered tag list."""
    tags = [t for t in (tags or [])]
    candidates = {u for (tag, u), (_, r, _, _) in rank_table.items() if r <= top_n and tag in tags}
    scored = []
    for u in candidates:
        total = 0.0
        for t in tags:
            if t is not None and (t, u) in rank_table:
                total += rank_table[(t, u)][3]
        scored.append((float("%.4f" % total), str(u), u))
    scored.sort(reverse=True)
    return [(i, u, s) for i, (s, _, u) in enumerate(scored[:k], start=1) if u in profile_table]
