"""Plain-Python restatements of the rules, used as brute-force references."""

from __future__ import annotations

import hashlib
import math
import re

import numpy as np
import pyarrow.parquet as pq
import regex

MASK = 0xFFFFFFFF
WS = r"[ \t\n\x0b\f\r]"


def _rotl(x: int, r: int) -> int:
    return ((x << r) | (x >> (32 - r))) & MASK


def _mix_k1(k1: int) -> int:
    k1 = (k1 * 0xCC9E2D51) & MASK
    k1 = _rotl(k1, 15)
    return (k1 * 0x1B873593) & MASK


def _mix_h1(h1: int, k1: int) -> int:
    h1 ^= k1
    h1 = _rotl(h1, 13)
    return (h1 * 5 + 0xE6546B64) & MASK


def murmur3_legacy(data: bytes, seed: int = 42) -> int:
    """Murmur3-32 where each trailing byte is mixed as its own sign-extended block."""
    h1 = seed
    n = len(data)
    aligned = n - n % 4
    for i in range(0, aligned, 4):
        h1 = _mix_h1(h1, _mix_k1(int.from_bytes(data[i : i + 4], "little")))
    for i in range(aligned, n):
        b = data[i] - 256 if data[i] > 127 else data[i]
        h1 = _mix_h1(h1, _mix_k1(b & MASK))
    h1 ^= n
    h1 ^= h1 >> 16
    h1 = (h1 * 0x85EBCA6B) & MASK
    h1 ^= h1 >> 13
    h1 = (h1 * 0xC2B2AE35) & MASK
    h1 ^= h1 >> 16
    return h1 - (1 << 32) if h1 & 0x80000000 else h1


def bucket(token: str, width: int = 25000) -> int:
    return murmur3_legacy(token.encode("utf-8")) % width


def java_split(s: str | None, sep_regex: str):
    if s is None:
        return None
    if s == "":
        return [""]
    parts = re.split(sep_regex, s)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def finite(s: str | None):
    if s is None:
        return None
    t = re.sub(r"^[\x00-\x20]+|[\x00-\x20]+$", "", s)
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return None
    v = float(t)
    return v if math.isfinite(v) else None


def unit(key, seed: int = 11) -> float:
    return int(hashlib.md5(f"{seed}:{key}".encode()).hexdigest()[:8], 16) / 2**32


def table(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def once(rows: list[dict], key: str = "line_id") -> list[dict]:
    seen = {}
    for r in rows:
        seen.setdefault(r[key], r)
    return list(seen.values())


def counts(tokens: list[str], width: int = 25000) -> dict[int, float]:
    out: dict[int, float] = {}
    for t in tokens:
        b = bucket(t, width)
        out[b] = out.get(b, 0.0) + 1.0
    return out


def fold(text: str) -> str:
    return "".join(chr(ord(c) - 0xFEE0) if 0xFF01 <= ord(c) <= 0xFF5E else c for c in text).lower()


def segment_all(text: str | None, words: set[str]) -> list[str]:
    """Tokens in run order, each run's tokens by start then longer first."""
    if text is None:
        return []
    longest = max((len(w) for w in words), default=1)
    tokens: list[str] = []
    for run in regex.findall(r"\p{Han}+|[a-z0-9]+", fold(text)):
        if not regex.match(r"\p{Han}", run):
            tokens.append(run)
            continue
        items = []
        covered = set()
        n = len(run)
        for s in range(n):
            for ln in range(1, min(longest, n - s) + 1):
                if run[s : s + ln] in words:
                    items.append((s, -ln, run[s : s + ln]))
                    covered.update(range(s, s + ln))
        items += [(p, -1, run[p]) for p in range(n) if p not in covered]
        tokens.extend(t for *_, t in sorted(items))
    return tokens


def dictionary(folder: str) -> set[str]:
    out = set()
    for r in table(folder, "seg_words"):
        w = fold(re.sub(r"^[\x00-\x20]+|[\x00-\x20]+$", "", r["word"]))
        if w:
            out.add(w)
    return out


def stoplist(folder: str) -> set[str]:
    return {re.sub(r"^[\x00-\x20]+|[\x00-\x20]+$", "", r["token"]) for r in table(folder, "stop_tokens")}


def logistic_descent(rows: list[tuple[float, dict[int, float]]], width=25000, iters=100, step=1.0, reg=0.01, tol=1e-3):
    """Full-batch logistic descent with the L2 step of the trainer; returns (w, steps, losses)."""
    n = len(rows)
    r_idx, c_idx, vals, ys = [], [], [], np.array([y for y, _ in rows])
    for i, (_, x) in enumerate(rows):
        for b, v in x.items():
            r_idx.append(i)
            c_idx.append(b)
            vals.append(v)
    r_idx, c_idx, vals = np.array(r_idx, dtype=int), np.array(c_idx, dtype=int), np.array(vals)
    w = np.zeros(width)
    losses = []
    steps = 0
    for t in range(1, iters + 1):
        m = np.bincount(r_idx, weights=vals * w[c_idx], minlength=n)
        p = 1.0 / (1.0 + np.exp(-m))
        losses.append(float(np.mean(np.maximum(m, 0) - m * ys + np.log1p(np.exp(-np.abs(m))))) + 0.5 * reg * float(w @ w))
        g = np.bincount(c_idx, weights=vals * (p - ys)[r_idx], minlength=width) / n
        eta = step / math.sqrt(t)
        new = (1 - eta * reg) * w - eta * g
        delta = new - w
        w = new
        steps = t
        if t > 1 and np.linalg.norm(delta) < tol * max(np.linalg.norm(w), 1.0):
            break
    return w, steps, losses


def elastic_net_exact(x: np.ndarray, y: np.ndarray, lam: float, alpha: float, sweeps: int = 20000):
    """Exact minimiser of the standardised elastic net by coordinate descent."""
    mx, sx = x.mean(axis=0), x.std(axis=0)
    my, sy = y.mean(), y.std()
    xs = np.where(sx > 0, (x - mx) / np.where(sx > 0, sx, 1), 0.0)
    ys = (y - my) / sy
    n, d = xs.shape
    v = np.zeros(d)
    l1, l2 = lam * alpha / sy, lam * (1 - alpha) / sy
    col = (xs**2).sum(axis=0) / n
    resid = ys - xs @ v
    for _ in range(sweeps):
        biggest = 0.0
        for j in range(d):
            if col[j] == 0:
                continue
            rho = xs[:, j] @ resid / n + col[j] * v[j]
            new = math.copysign(max(abs(rho) - l1, 0.0), rho) / (col[j] + l2)
            if new != v[j]:
                resid -= xs[:, j] * (new - v[j])
                biggest = max(biggest, abs(new - v[j]))
                v[j] = new
        if biggest < 1e-13:
            break
    w = np.where(sx > 0, v * sy / np.where(sx > 0, sx, 1), 0.0)
    b = my - w @ mx
    return w, b
