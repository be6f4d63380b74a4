"""Plain-Python statements of the cleaning and scoring rules, row by row.

The tests run these over the same input as the Spark jobs and compare the
results.  They are written for clarity, not speed, and share no code
with the library.
"""

from __future__ import annotations

import hashlib
import json
import math

FIELDS = ("name", "rating", "address", "phone", "certifications", "description", "website",
          "source", "zip_code")
TEXT = ("name", "address", "phone", "description", "website", "source", "zip_code")
SENTINELS = {"", "N/A", "Unknown"}
WEIGHTS = (("name", 1.0), ("rating", 0.7), ("address", 0.8), ("phone", 0.6),
           ("certifications", 0.5), ("description", 0.4), ("website", 0.5))
VOCAB = ("residential roofing", "commercial roofing", "roof replacement", "roof repair",
         "roof inspection", "roof maintenance", "emergency roof repair", "storm damage",
         "shingle roofing", "metal roofing", "flat roofing", "tile roofing", "slate roofing",
         "gutter installation", "skylight installation", "insulation", "ventilation")

_MISSING = object()


class _Invalid(ValueError):
    pass


def _no_dupes(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Invalid("duplicate key")
    return dict(pairs)


def _no_constant(name):
    raise _Invalid(name)


def strict_loads(text: str):
    return json.loads(text, object_pairs_hook=_no_dupes, parse_constant=_no_constant)


def parse(text: str | None):
    """('record', dict) | ('reject', reason)."""
    try:
        v = strict_loads(text)
    except (ValueError, TypeError, RecursionError):
        return "reject", "invalid_json"
    if isinstance(v, dict):
        return "record", v
    return "reject", "not_object"


def compact(v) -> str:
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def as_text(v):
    if v is _MISSING or v is None:
        return None
    if isinstance(v, str):
        return v
    return compact(v)


def rating(v):
    if v is _MISSING or v is None:
        return None
    if isinstance(v, bool):
        return 1.0 if v else None
    if isinstance(v, (int, float)):
        if v == 0:
            return None
        x = float(v)
    elif isinstance(v, str):
        if v in ("", "N/A"):
            return None
        try:
            x = float(v.strip())
        except ValueError:
            return None
    else:
        return None
    if math.isnan(x) or math.isinf(x):
        return None
    return x


def certifications(v):
    if v is _MISSING or v is None:
        return None
    if isinstance(v, list):
        return [None if e is None else (e if isinstance(e, str) else compact(e)) for e in v]
    return []


def sentinel(v):
    return None if v is None or v in SENTINELS else v


def split_address(address):
    if address is None or address in ("", "N/A"):
        return None, None
    parts = address.split(",")
    if len(parts) == 1:
        return None, None
    tokens = parts[-1].split()
    state = tokens[0] if tokens else None
    city = parts[-2].strip() if len(parts) >= 3 else None
    return sentinel(city), sentinel(state)


def record_id(name, address, run_id, seq):
    if name is not None and address is not None:
        return hashlib.md5((name + "|" + address).lower().encode("utf-8")).hexdigest()
    return f"contractor_{run_id}_{seq}"


def quality(rec) -> float:
    total = 0.0
    for f, w in WEIGHTS:
        v = rec[f]
        if v is not None and (f != "certifications" or len(v) > 0):
            total += w
    return total / 4.5


def valid_required(obj) -> bool:
    def ok(k):
        v = obj.get(k, None)
        return isinstance(v, str) and len(v) > 0
    return ok("name") and ok("address")


def clean(run_id, seq, obj):
    def get(k):
        return obj.get(k, _MISSING)

    raw_address = as_text(get("address"))
    rec = {f: sentinel(as_text(get(f))) for f in TEXT}
    rec["rating"] = rating(get("rating"))
    rec["certifications"] = certifications(get("certifications"))
    rec["city"], rec["state"] = split_address(raw_address)
    rec["id"] = record_id(rec["name"], rec["address"], run_id, seq)
    rec["data_quality_score"] = quality(rec)
    rec["run_id"], rec["seq"] = run_id, seq
    return rec


def size(certs) -> str:
    n = len(certs or [])
    return "Large" if n >= 3 else "Medium" if n >= 1 else "Small"


def services(description):
    low = (description or "").lower()
    return [p for p in VOCAB if p in low] if description is not None else []


def high_value(rec) -> bool:
    n = len(rec["certifications"] or [])
    r = rec["rating"]
    pts = (2 if r is not None and r >= 4.5 else 1 if r is not None and r >= 4.0 else 0)
    pts += 2 if n >= 3 else 1 if n >= 1 else 0
    pts += 1 if rec["data_quality_score"] >= 0.8 else 0
    s = size(rec["certifications"])
    pts += 2 if s == "Large" else 1 if s == "Medium" else 0
    return pts >= 4


def enrich(rec):
    out = dict(rec)
    out["years_in_business"] = None
    out["estimated_size"] = size(rec["certifications"])
    out["services"] = services(rec["description"])
    out["high_value_prospect"] = high_value(rec)
    return out


def cleaned_rows(elements):
    """Cleaned records of distinct ``(run_id, seq, record)`` elements."""
    seen = {}
    for run_id, seq, text in elements:
        seen[(run_id, seq)] = text
    out = []
    for (run_id, seq), text in seen.items():
        status, value = parse(text)
        if status == "record":
            out.append(clean(run_id, seq, value))
    return out


def best_per_id(rows):
    best = {}
    for r in rows:
        cur = best.get(r["id"])
        key = (-r["data_quality_score"], r["run_id"], r["seq"])
        if cur is None or key < (-cur["data_quality_score"], cur["run_id"], cur["seq"]):
            best[r["id"]] = r
    return list(best.values())
