"""One-proposal-at-a-time simulation of flight re-scheduling, used to check the distributed jobs."""

import re
from datetime import timedelta

PAT = re.compile(r"^([0-9]{1,2}):([0-5][0-9])(?::([0-5][0-9]))?(?:\.[0-9]+)?$")


def secs(text):
    if text is None:
        return None
    m = PAT.match(re.sub(r"^\s+|\s+$", "", text))
    if not m:
        return None
    return int(m.group(1)) * 3600 + int(m.group(2)) * 60 + int(m.group(3) or 0)


def simulate(t, as_of):
    dur = {}
    for r in t["routes"]:
        s = secs(r["duration"])
        if s is not None:
            k = (r["origin_id"], r["destination_id"])
            dur[k] = min(dur.get(k, s), s)
    large = {s["plane_id"] for s in t["seats"] if s["seat_class"] and s["seat_class"].lower() == "business"}
    planes = {p["plane_id"] for p in t["planes"]}
    qual = {}
    for role, table in (("pilot", "pilots"), ("attendant", "attendants")):
        for w in t[table]:
            qual[(role, w["worker_id"])] = qual.get((role, w["worker_id"]), False) or w["is_qualified"] == 1
    busy = {}
    crew = {}
    for c in t["crew_assignments"]:
        if c["role"] in ("pilot", "attendant"):
            crew.setdefault(c["flight_id"], set()).add((c["role"], c["worker_id"]))
    for f in t["flights"]:
        d = dur.get((f["origin_id"], f["destination_id"]))
        if f["status"] == "cancelled" or d is None:
            continue
        iv = (f["departure_ts"], f["departure_ts"] + timedelta(seconds=d), f["flight_id"])
        busy.setdefault(("plane", f["plane_id"]), []).append(iv)
        for k in crew.get(f["flight_id"], ()):
            busy.setdefault(k, []).append(iv)
    props = sorted((f for f in t["flights"] if f["status"] == "cancelled"), key=lambda f: f["flight_id"])
    valid, sched = {}, {}
    accepted = []
    next_id = max(f["flight_id"] for f in t["flights"])
    for p in props:
        fid = p["flight_id"]
        pil = sorted(w for r, w in crew.get(fid, ()) if r == "pilot")
        att = sorted(w for r, w in crew.get(fid, ()) if r == "attendant")
        d = dur.get((p["origin_id"], p["destination_id"]))
        reason = None
        if p["origin_id"] == p["destination_id"]:
            reason = "same_airports"
        elif d is None:
            reason = "route"
        else:
            minutes = (d + 30) // 60
            start, end = p["departure_ts"], p["departure_ts"] + timedelta(minutes=minutes)
            is_long = minutes > 360
            big = p["plane_id"] in large

            def is_busy(key, start=start, end=end, fid=fid):
                return any(s < end and start < e and f != fid for s, e, f in busy.get(key, []))
            if p["departure_ts"] < as_of:
                reason = "past"
            elif p["plane_id"] not in planes:
                reason = "plane"
            elif is_long and not big:
                reason = "long_needs_large"
            elif len(pil) != (3 if big else 2):
                reason = "pilot_count"
            elif len(att) != (6 if big else 3):
                reason = "attendant_count"
            elif is_busy(("plane", p["plane_id"])):
                reason = "plane_busy"
            elif any(("pilot", w) not in qual or (is_long and not qual[("pilot", w)]) or is_busy(("pilot", w))
                     for w in pil):
                reason = "pilot_busy"
            elif any(("attendant", w) not in qual or (is_long and not qual[("attendant", w)])
                     or is_busy(("attendant", w)) for w in att):
                reason = "attendant_busy"
        valid[fid] = reason
        if p["departure_ts"] <= as_of:
            continue
        if reason is None:
            keys = [("plane", p["plane_id"])] + [("pilot", w) for w in pil] + [("attendant", w) for w in att]
            if any(k in keys2 and s < end and start < e for s, e, keys2 in accepted for k in keys):
                sched[fid] = ("conflict", None)
            else:
                next_id += 1
                accepted.append((start, end, set(keys)))
                sched[fid] = (None, next_id)
        else:
            sched[fid] = (reason, None)
    return valid, sched
