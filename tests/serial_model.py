"""A plain-Python, one-command-at-a-time model of the file command rules.

Tests compare the distributed fold with this model on small inputs.
"""

import hashlib
import json
import re

EMPTY_SHA = hashlib.sha256(b"").hexdigest().upper()
UUID = re.compile(r"[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}")
HASH = re.compile(r"[0-9a-fA-F]{64}")
ACCEPTED = {
    "create": ("isdir", "islink", "checksum", "filesize", "userattr", "attrhash",
               "changetime", "modifytime", "accesstime", "createtime"),
    "content": ("ifmatch", "checksum", "filesize", "changetime", "modifytime"),
    "attributes": ("ifmatch", "userattr", "changetime"),
    "timestamps": ("changetime", "modifytime", "accesstime"),
    "delete": (),
}


def sha(text):
    return hashlib.sha256(text.encode("utf-8")).hexdigest().upper()


def is_uuid(v):
    return v is not None and UUID.fullmatch(v) is not None


def _strict_loads(v):
    def reject(token):
        raise ValueError(token)

    return json.loads(v, parse_constant=reject)


def is_json_container(v):
    if v is None:
        return False
    try:
        parsed = _strict_loads(v)
    except ValueError:
        return False
    return isinstance(parsed, (dict, list)) and v.lstrip(" \t\n\r")[:1] in ("{", "[")


def errors(c):
    op = c["op"]
    acc = ACCEPTED.get(op, ())
    errs = set()
    if op not in ACCEPTED:
        errs.add("op")
    for f in ("fileuid", "accountuid", "deviceuid"):
        if not is_uuid(c[f]):
            errs.add(f)
    for f in ("ifmatch", "checksum", "attrhash"):
        if f in acc and c[f] is not None and not HASH.fullmatch(c[f]):
            errs.add(f)
    if "userattr" in acc and c["userattr"] is not None and not is_json_container(c["userattr"]):
        errs.add("userattr")
    req = {"content": ("ifmatch", "checksum", "filesize"), "attributes": ("ifmatch", "userattr")}.get(op, ())
    for f in req:
        if c[f] is None:
            errs.add(f)
    if op == "timestamps" and all(c[f] is None for f in ("changetime", "modifytime", "accesstime")):
        errs.add("changetime")
    return sorted(errs)


def apply(catalog_rows, commands, repeat_ok=False):
    """Return ({seq: (status, row_after_or_None, command)}, final_catalog)."""
    cat = {r["fileuid"].lower(): dict(r) for r in catalog_rows}
    seen, out = set(), {}
    for c in sorted(commands, key=lambda r: r["seq"]):
        if c["seq"] in seen:
            continue
        seen.add(c["seq"])
        if errors(c):
            out[c["seq"]] = (422, None, c)
            continue
        op = c["op"]
        acc = ACCEPTED[op]
        v = {f: (c[f] if f in acc else None) for f in ACCEPTED["create"] + ("ifmatch",)}
        k, now = c["fileuid"].lower(), c["request_time"]
        row = cat.get(k)
        live = row is not None and not row["isdeleted"]
        if op == "create":
            if live:
                out[c["seq"]] = (409, None, c)
                continue
            if row is None:
                ua = v["userattr"] if v["userattr"] is not None else "{}"
                row = dict(fileuid=k, accountuid=c["accountuid"].lower(), isdir=bool(v["isdir"]),
                           islink=bool(v["islink"]), isdeleted=False,
                           filesize=v["filesize"] if v["filesize"] is not None else 0,
                           checksum=v["checksum"] if v["checksum"] is not None else EMPTY_SHA,
                           userattr=ua, attrhash=sha(ua),
                           changetime=v["changetime"] if v["changetime"] is not None else now,
                           modifytime=v["modifytime"], accesstime=v["accesstime"],
                           createtime=v["createtime"] if v["createtime"] is not None else now)
            else:
                row = dict(row)
                for f in ("isdir", "islink", "filesize", "checksum", "userattr", "attrhash",
                          "changetime", "modifytime", "accesstime", "createtime"):
                    if v[f] is not None:
                        row[f] = v[f]
                if v["userattr"] is not None:
                    row["attrhash"] = sha(v["userattr"])
                row["accountuid"] = c["accountuid"].lower()
                row["isdeleted"] = False
                row["fileuid"] = k
            cat[k] = row
            out[c["seq"]] = (201, dict(row), c)
            continue
        if op == "delete":
            if live:
                row = dict(row, isdeleted=True)
                cat[k] = row
                out[c["seq"]] = (200, dict(row), c)
            elif repeat_ok and row is not None:
                out[c["seq"]] = (200, dict(row), c)
            else:
                out[c["seq"]] = (404, None, c)
            continue
        if not live:
            out[c["seq"]] = (404, None, c)
            continue
        row = dict(row)
        if op == "content":
            if v["ifmatch"] != row["checksum"]:
                out[c["seq"]] = (412, None, c)
                continue
            row.update(checksum=v["checksum"], filesize=v["filesize"],
                       changetime=v["changetime"] if v["changetime"] is not None else now,
                       modifytime=v["modifytime"] if v["modifytime"] is not None else now)
        elif op == "attributes":
            if v["ifmatch"] != row["attrhash"]:
                out[c["seq"]] = (412, None, c)
                continue
            row.update(userattr=v["userattr"], attrhash=sha(v["userattr"]),
                       changetime=v["changetime"] if v["changetime"] is not None else now)
        else:
            for f in ("modifytime", "accesstime"):
                if v[f] is not None:
                    row[f] = v[f]
            row["changetime"] = v["changetime"] if v["changetime"] is not None else now
        row["fileuid"] = k
        cat[k] = row
        out[c["seq"]] = (200, dict(row), c)
    return out, cat


ACCOUNT_NON_KEY = ["rootfileuid", "email", "displayname", "password", "isdeleted", "logintime", "changetime", "createtime"]


def apply_accounts(registry_rows, commands):
    """Serial model of the account rules: ({seq: (status, changed)}, {key: row})."""
    accounts = {r["accountuid"].lower(): dict(r) for r in registry_rows}
    owner = {r["email"]: k for k, r in accounts.items() if r["email"] is not None}
    out = {}
    for c in sorted(commands, key=lambda r: r["seq"]):
        if not is_uuid(c["accountuid"]):
            out[c["seq"]] = (422, False)
            continue
        key, sup, op = c["accountuid"].lower(), set(c["supplied"] or []), c["op"]
        cur = accounts.get(key)
        if op == "update" and not sup & set(ACCOUNT_NON_KEY):
            out[c["seq"]] = (422, False)
            continue
        if (op == "insert" or (cur is None and op == "upsert")) and not {"rootfileuid", "email", "displayname", "password"} <= sup:
            out[c["seq"]] = (422, False)
            continue
        if (cur is not None and op == "insert") or (cur is None and op == "update"):
            out[c["seq"]] = (200, False)
            continue
        new = dict(cur) if cur else {"accountuid": key, "isdeleted": False, "logintime": None,
                                     "changetime": None, "createtime": c["request_time"]}
        for f in ACCOUNT_NON_KEY:
            if f in sup:
                new[f] = c[f]
        holder = owner.get(new.get("email"))
        if "email" in sup and holder is not None and holder != key:
            out[c["seq"]] = (409, False)
            continue
        if any(new.get(f) is None for f in ACCOUNT_NON_KEY if f not in ("logintime", "changetime")):
            out[c["seq"]] = (409, False)
            continue
        changed = cur is None or any(cur.get(f) != new.get(f) for f in new)
        if cur is not None and cur["email"] != new["email"] and owner.get(cur["email"]) == key:
            del owner[cur["email"]]
        owner[new["email"]] = key
        accounts[key] = new
        out[c["seq"]] = (200, changed)
    return out, accounts


def upsert_touch(catalog_rows, commands):
    """Serial model of insert-or-touch: {fileuid_lower: row} for every touched file."""
    cat = {r["fileuid"].lower(): dict(r) for r in catalog_rows}
    touched = {}
    seen = set()
    cols = ["accountuid", "isdir", "islink", "filesize", "checksum", "userattr", "modifytime", "accesstime", "createtime"]
    for c in sorted(commands, key=lambda r: r["seq"]):
        if c["seq"] in seen or not is_uuid(c["fileuid"]) or not is_uuid(c["accountuid"]):
            continue
        seen.add(c["seq"])
        k, now = c["fileuid"].lower(), c["request_time"]
        v = dict(c, accountuid=c["accountuid"].lower())
        if k not in cat:
            ua = v["userattr"] if v["userattr"] is not None else "{}"
            cat[k] = dict(fileuid=k, accountuid=v["accountuid"], isdir=bool(v["isdir"]), islink=bool(v["islink"]),
                          isdeleted=False, filesize=v["filesize"] if v["filesize"] is not None else 0,
                          checksum=v["checksum"] if v["checksum"] is not None else EMPTY_SHA, userattr=ua,
                          attrhash=sha(ua), changetime=v["changetime"] if v["changetime"] is not None else now,
                          modifytime=v["modifytime"], accesstime=v["accesstime"],
                          createtime=v["createtime"] if v["createtime"] is not None else now)
        else:
            row = cat[k]
            for f in cols:
                if v[f] is not None:
                    row[f] = v[f]
            if v["userattr"] is not None:
                row["attrhash"] = sha(v["userattr"])
            row["changetime"] = now
        touched[k] = cat[k]
    return touched


def _form_pairs(body):
    from urllib.parse import unquote_to_bytes

    pairs = []
    for piece in body.split("&"):
        if piece == "":
            continue
        k, sep, v = piece.partition("=")
        try:
            k = unquote_to_bytes(k.replace("+", " ")).decode("utf-8")
            v = unquote_to_bytes(v.replace("+", " ")).decode("utf-8") if sep else ""
        except UnicodeDecodeError:
            return None
        if re.search(r"%(?![0-9a-fA-F]{2})", piece):
            return None
        pairs.append((k, v))
    return pairs


def decode_request(route, content_type, body):
    """Serial model of request decoding: (op, path_arg, status, fields, dropped)."""
    files = ["fileuid", "accountuid", "deviceuid", "isdir", "islink", "filesize", "checksum", "userattr",
             "attrhash", "changetime", "modifytime", "accesstime", "createtime"]
    accounts = ["accountuid", "rootfileuid", "email", "displayname", "password", "isdeleted", "logintime",
                "changetime", "createtime"]
    routes = {"PUT /files/create": "create", "PUT /files/content": "content", "PUT /files/attributes": "attributes",
              "PUT /files/timestamps": "timestamps", "DELETE /files": "delete", "PUT /accounts/insert": "account_insert",
              "PUT /content": "content_put"}
    op, arg = routes.get(route), None
    if route.startswith("PUT /accounts/update/"):
        op, arg = "account_update", route[len("PUT /accounts/update/"):]
    elif re.fullmatch(r"POST /journal/latest/[^/]*", route):
        op, arg = "latest", route[len("POST /journal/latest/"):]
    elif re.fullmatch(r"POST /journal/[^/]*", route):
        op, arg = "tail", route[len("POST /journal/"):]
    accepted = (files if op in ("create", "content", "attributes", "timestamps", "delete") else
                accounts if op in ("account_insert", "account_update") else
                ["name", "size"] if op == "content_put" else
                ["deviceuid", "accountuid", "fileuid"] if op in ("tail", "latest") else [])
    ctype = (content_type or "").split(";")[0].strip().lower()
    pairs = None
    if ctype == "application/json":
        try:
            obj = _strict_loads(body)
            if isinstance(obj, dict) and body.lstrip(" \t\n\r")[:1] == "{":
                pairs = [(k, v if isinstance(v, str) else json.dumps(v, separators=(",", ":"), ensure_ascii=False))
                         for k, v in obj.items()]
        except ValueError:
            pairs = None
    elif ctype == "application/x-www-form-urlencoded":
        pairs = _form_pairs(body)
    if pairs is None:
        return op, arg, 400, {}, []
    keys = list(dict.fromkeys(k for k, _ in pairs))
    fields, dropped = {}, []
    for k in keys:
        vs = [v for kk, v in pairs if kk == k]
        if k in accepted:
            fields[k] = vs[-1] if ctype == "application/json" or len(vs) == 1 else json.dumps(vs, separators=(",", ":"), ensure_ascii=False)
        else:
            dropped.append(k)
    return op, arg, None, fields, sorted(dropped)
