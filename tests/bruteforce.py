"""Straightforward single-machine versions of the transaction rules, used to
check the Spark jobs on small inputs."""

import datetime
import json
import math
import re


def _reject_constant(name):
    raise ValueError(name)


def parse(value):
    """(reason, ordered (name, value) pairs) with numbers kept as written."""
    if value is None:
        return "null_value", None
    if value.strip() == "":
        return "empty", None
    try:
        doc = json.loads(
            value,
            object_pairs_hook=lambda pairs: ("object", pairs),
            parse_constant=_reject_constant,
            parse_float=lambda s: ("number", s),
            parse_int=lambda s: ("number", s),
        )
    except ValueError:
        return "not_json", None
    if not (isinstance(doc, tuple) and doc[0] == "object"):
        return "not_object", None
    return None, doc[1]


def text(pairs, name):
    fields = dict(pairs)
    if name not in fields:
        return None
    v = fields[name]
    if v is None:
        return "null"
    if isinstance(v, str):
        return v
    if isinstance(v, tuple) and v[0] == "number":
        return v[1]
    if v is True:
        return "true"
    if v is False:
        return "false"
    return ""


def measure(pairs):
    fields = dict(pairs)
    if "RESPONSE_TIME" not in fields:
        return None
    v = fields["RESPONSE_TIME"]
    if isinstance(v, tuple) and v[0] == "number":
        return float(v[1])
    if isinstance(v, str):
        s = v.strip()
        if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?", s):
            return float(s)
        return float("nan") if s == "NaN" else 0.0
    return 1.0 if v is True else 0.0


def event_millis(s):
    if s is None:
        return None
    m = re.fullmatch(r"(\d{4})(\d{2})(\d{2})(\d{2})(\d{2})(\d{2})(\d{3})", s)
    if m:
        s = f"{m[1]}-{m[2]}-{m[3]} {m[4]}:{m[5]}:{m[6]}.{m[7]}"
    zone = 0
    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,9}))?", s)
    if not m:
        m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,9}))?(Z|[+-]\d{2}:\d{2})", s)
        if not m:
            return None
        if m[8] != "Z":
            sign = 1 if m[8][0] == "+" else -1
            zone = sign * (int(m[8][1:3]) * 3600 + int(m[8][4:6]) * 60)
    try:
        millis = int((m[7] or "0")[:3].ljust(3, "0"))
        moment = datetime.datetime(
            int(m[1]), int(m[2]), int(m[3]), int(m[4]), int(m[5]), int(m[6]), tzinfo=datetime.timezone.utc
        )
    except ValueError:
        return None
    return int(moment.timestamp()) * 1000 + millis - zone * 1000


def judge(value):
    """(reason, info) for one record value under the transaction rules."""
    reason, pairs = parse(value)
    if reason:
        return reason, None
    fields = dict(pairs)
    for name, why in [
        ("MERCHANT_NO", "missing_merchant"),
        ("DIV", "missing_div"),
        ("COUNTRY", "missing_country"),
        ("RESPONSE_TIME", "missing_measure"),
    ]:
        if name not in fields:
            return why, None
    t = fields.get("TRANSACTION_TIME")
    t_text = t if isinstance(t, str) else (t[1] if isinstance(t, tuple) and t[0] == "number" else None)
    millis = event_millis(t_text)
    if millis is None:
        return "bad_time", None
    parts = tuple(text(pairs, n) for n in ("MERCHANT_NO", "DIV", "COUNTRY"))
    return None, {"key": ":".join(parts), "parts": parts, "measure": measure(pairs), "millis": millis}


def window_stats(records, size_ms, grace_ms):
    """records: (topic, partition, offset, value), copies already removed."""
    accepted = []
    for t, p, o, v in records:
        reason, info = judge(v)
        if reason is None:
            accepted.append((t, p, o, info))
    accepted.sort(key=lambda r: (r[0], r[1], r[2]))
    stream = {}
    groups = {}
    for t, p, o, info in accepted:
        now = max(stream.get((t, p), -(10**18)), info["millis"])
        stream[(t, p)] = now
        start = (info["millis"] // size_ms) * size_ms
        if grace_ms is not None and start + size_ms + grace_ms <= now:
            continue
        group = groups.setdefault((info["key"], start), [0, [], info["parts"]])
        group[0] += 1
        group[1].append(info["measure"])
    out = {}
    for (key, start), (count, measures, parts) in groups.items():
        top = float("nan") if any(math.isnan(x) for x in measures) else max([0.0] + measures)
        out[(key, start)] = (count, top, sum(measures) / count, parts)
    return out


def plain(value):
    """A parsed value with numbers as floats, for comparing documents."""
    if isinstance(value, tuple) and value[0] == "number":
        return float(value[1])
    if isinstance(value, tuple) and value[0] == "object":
        return {k: plain(v) for k, v in value[1]}
    if isinstance(value, list):
        return [plain(v) for v in value]
    return value


def plain_object(pairs):
    return {k: plain(v) for k, v in pairs}


def loads_plain(text):
    return json.loads(text, parse_float=float, parse_int=float)


def time_text(pairs, name="TRANSACTION_TIME"):
    v = dict(pairs).get(name)
    if isinstance(v, str):
        return v
    if isinstance(v, tuple) and v[0] == "number":
        return v[1]
    return None


def iso_millis(millis):
    moment = datetime.datetime.fromtimestamp(millis / 1000, datetime.timezone.utc)
    return moment.strftime("%Y-%m-%dT%H:%M:%S.") + f"{millis % 1000:03d}Z"


def csv_fields(text):
    """Fields of one lookup CSV line: commas separate; a field starting with a
    quote runs to the matching quote, doubled quotes inside stand for one."""
    fields, i, n = [], 0, len(text)
    while True:
        if i < n and text[i] == '"':
            j, buf, closed = i + 1, "", False
            while j < n:
                if text[j] == '"':
                    if j + 1 < n and text[j + 1] == '"':
                        buf, j = buf + '"', j + 2
                        continue
                    closed, j = True, j + 1
                    break
                buf, j = buf + text[j], j + 1
            if closed:
                fields.append(buf)
                comma = text.find(",", j)
                if comma < 0:
                    return fields
                i = comma + 1
                continue
        comma = text.find(",", i)
        if comma < 0:
            fields.append(text[i:])
            return fields
        fields.append(text[i:comma])
        i = comma + 1
