"""Checks JSON values against JSON Schemas."""

from __future__ import annotations

import json
import re
from fractions import Fraction
from urllib.parse import unquote

_TYPES = {"object": dict, "array": list, "string": str, "boolean": bool, "null": type(None),
          "integer": int, "number": (int, float)}
_ONE = {"not", "if", "then", "else", "contains", "propertyNames", "additionalProperties", "items"}
_LISTS = {"allOf", "anyOf", "oneOf", "prefixItems"}
_MAPS = {"properties", "patternProperties", "dependentSchemas", "$defs", "definitions"}
_PLAIN = {"type", "enum", "const", "minimum", "maximum", "exclusiveMinimum", "exclusiveMaximum", "multipleOf",
          "minLength", "maxLength", "pattern", "minItems", "maxItems", "uniqueItems", "minContains", "maxContains",
          "required", "minProperties", "maxProperties", "dependentRequired", "$ref"}
#: Keywords that describe a value and never reject one.
_NOTES = {"title", "description", "default", "examples", "deprecated", "readOnly", "writeOnly", "format", "$schema",
          "$comment", "contentEncoding", "contentMediaType"}


def _target(root: dict | bool, ref: str) -> dict | bool:
    """The part of ``root`` that a reference such as ``#/$defs/name`` names."""
    if ref != "#" and not ref.startswith("#/"):
        raise ValueError(f"reference outside the schema: {ref}")
    part = root
    for step in unquote(ref).split("/")[1:]:
        step = step.replace("~1", "/").replace("~0", "~")
        try:
            part = part[int(step)] if isinstance(part, list) else part[step]
        except (KeyError, IndexError, TypeError) as e:
            raise ValueError(f"reference to nothing: {ref}") from e
    return part


def check_schema(schema: dict | bool, root: dict | bool | None = None) -> None:
    """Raises ``ValueError`` if a schema has parts that :func:`schema_errors` does not know."""
    root = schema if root is None else root
    if isinstance(schema, bool):
        return
    if not isinstance(schema, dict):
        raise ValueError(f"not a schema: {schema!r}")
    if unknown := schema.keys() - _ONE - _LISTS - _MAPS - _PLAIN - _NOTES:
        raise ValueError(f"unknown schema keywords: {', '.join(sorted(unknown))}")
    kinds = schema.get("type", [])
    if unknown := set([kinds] if isinstance(kinds, str) else kinds) - _TYPES.keys():
        raise ValueError(f"unknown types: {', '.join(sorted(unknown))}")
    for pattern in (*schema.get("patternProperties", ()), schema.get("pattern", "")):
        try:
            re.compile(pattern)
        except re.error as e:
            raise ValueError(f"unknown pattern: {pattern}") from e
    seen, part = set(), schema
    while isinstance(part, dict) and "$ref" in part:
        if part["$ref"] in seen:
            raise ValueError(f"reference to itself: {part['$ref']}")
        seen.add(part["$ref"])
        part = _target(root, part["$ref"])
    for name, value in schema.items():
        parts = (value.values() if name in _MAPS else value if name in _LISTS or name == "items" and isinstance(value, list)
                 else [value] if name in _ONE else ())
        for part in parts:
            check_schema(part, root)


def _is(value, kind: str) -> bool:
    if kind == "integer" and isinstance(value, float):
        return value.is_integer()
    return isinstance(value, _TYPES[kind]) and not (isinstance(value, bool) and kind in ("integer", "number"))


def _key(value) -> str:
    """Equal for equal JSON values: 1 and 1.0 are, 1 and true are not."""
    def plain(v):
        if isinstance(v, dict):
            return {k: plain(x) for k, x in v.items()}
        if isinstance(v, list):
            return [plain(x) for x in v]
        return int(v) if isinstance(v, float) and v.is_integer() else v
    return json.dumps(plain(value), sort_keys=True)


def schema_errors(value, schema: dict | bool, at: str = "$", root: dict | bool | None = None) -> list[str]:
    """Where ``value`` breaks ``schema``, which :func:`check_schema` accepts."""
    root = schema if root is None else root
    if isinstance(schema, bool):
        return [] if schema else [f"{at}: not allowed"]
    check = lambda part, s, where=at: schema_errors(part, s, where, root)
    kinds = schema.get("type")
    if kinds is not None:
        kinds = [kinds] if isinstance(kinds, str) else kinds
        if not any(_is(value, kind) for kind in kinds):
            return [f"{at}: not of type {' or '.join(kinds)}"]
    errors = check(value, _target(root, schema["$ref"])) if "$ref" in schema else []
    allowed = schema.get("enum", [value]), [schema.get("const", value)]
    if any(_key(value) not in map(_key, values) for values in allowed):
        errors.append(f"{at}: not an allowed value")
    if _is(value, "number"):
        if (value < schema.get("minimum", value) or value > schema.get("maximum", value)
                or "exclusiveMinimum" in schema and value <= schema["exclusiveMinimum"]
                or "exclusiveMaximum" in schema and value >= schema["exclusiveMaximum"]):
            errors.append(f"{at}: out of range")
        if "multipleOf" in schema and (value in (float("inf"), float("-inf")) or value != value
                                       or Fraction(str(value)) % Fraction(str(schema["multipleOf"]))):
            errors.append(f"{at}: not a multiple of {schema['multipleOf']}")
    for kind, unit in ((str, "Length"), (list, "Items"), (dict, "Properties")):
        if isinstance(value, kind) and not (
                schema.get(f"min{unit}", 0) <= len(value) <= schema.get(f"max{unit}", len(value))):
            errors.append(f"{at}: wrong length")
    if isinstance(value, str) and not re.search(schema.get("pattern", ""), value):
        errors.append(f"{at}: does not match {schema['pattern']}")
    if isinstance(value, dict):
        known, patterns = schema.get("properties", {}), schema.get("patternProperties", {})
        needed = [*schema.get("required", ()), *(n for k, names in schema.get("dependentRequired", {}).items()
                                                 if k in value for n in names)]
        errors += [f"{at}.{name}: missing" for name in dict.fromkeys(needed) if name not in value]
        for name, part in sorted(value.items()):
            own = [known[name]] if name in known else []
            own += [s for pattern, s in patterns.items() if re.search(pattern, name)]
            if not own and schema.get("additionalProperties") is False:
                errors.append(f"{at}.{name}: unknown")
            for s in own or [schema.get("additionalProperties", True)]:
                errors += check(part, s, f"{at}.{name}") if s is not False or own else []
            errors += check(name, schema.get("propertyNames", True), f"{at}.{name}")
        errors += [e for name, s in schema.get("dependentSchemas", {}).items() if name in value for e in check(value, s)]
    if isinstance(value, list):
        items = schema.get("items", True)
        first = items if isinstance(items, list) else schema.get("prefixItems", [])
        rest = True if isinstance(items, list) else items
        for i, part in enumerate(value):
            errors += check(part, first[i] if i < len(first) else rest, f"{at}[{i}]")
        if schema.get("uniqueItems") and len(set(map(_key, value))) < len(value):
            errors.append(f"{at}: repeated items")
        if "contains" in schema:
            n = sum(not check(part, schema["contains"]) for part in value)
            if not schema.get("minContains", 1) <= n <= schema.get("maxContains", n):
                errors.append(f"{at}: wrong number of matching items")
    errors += [e for s in schema.get("allOf", ()) for e in check(value, s)]
    if "anyOf" in schema and all(check(value, s) for s in schema["anyOf"]):
        errors.append(f"{at}: matches no alternative")
    if "oneOf" in schema and sum(not check(value, s) for s in schema["oneOf"]) != 1:
        errors.append(f"{at}: does not match exactly one alternative")
    if "not" in schema and not check(value, schema["not"]):
        errors.append(f"{at}: matches what is excluded")
    if "if" in schema:
        errors += check(value, schema.get("else" if check(value, schema["if"]) else "then", True))
    return errors
