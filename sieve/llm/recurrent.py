"""A small gated recurrent network over word numbers, in numpy.

The output is factored by class: a word's probability is that of its class
times that of the word within the class.  Words are numbered by frequency, and
a class is ``CLASS_WORDS`` numbers in a row.  The last class has no words of its
own; it stands for all words that the network has no number for.
"""

from __future__ import annotations

import heapq

import numpy as np

CLASS_WORDS = 64
HIDDEN = 32
INPUT = 16

# Words between two updates; the state goes on, the gradient doesn't.
WINDOW = 16

# Steps whose outputs are computed together when texts are scored, and weights that
# are updated together: few enough to stay in a core's cache.
SCORED_STEPS = 8
_BLOCK = 1 << 14

# Up to so many rows, the words of a class are computed together with other classes.
_FEW = 16

# Windows that are laid out together.
_LAID = 64

# The gradient of weights that a window has no use for.  From 0, their running means
# would fade to numbers so small that processors take many times longer for them.
_TINY = 1e-17

Weights = dict[str, np.ndarray]


def start_weights(counts: np.ndarray, rest: int, seed: int = 0) -> Weights:
    """Weights that give every word its share of ``counts`` (by word number, a
    multiple of CLASS_WORDS) and the last class that of ``rest``."""
    rng = np.random.default_rng(seed)
    classes = len(counts) // CLASS_WORDS
    held = counts.reshape(classes, CLASS_WORDS) + 0.1
    small = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype("float32")
    w = {"words": small(len(counts) + 2, INPUT), "in": small(INPUT, 3 * HIDDEN),
         "in_bias": np.zeros(3 * HIDDEN, "float32"), "state": small(HIDDEN, 3 * HIDDEN),
         "class": np.zeros((HIDDEN + 1, classes + 1), "float32"),
         "word": np.zeros((classes, HIDDEN + 1, CLASS_WORDS), "float32")}
    # The last row is what an output gets after any state.
    w["class"][-1] = np.log(np.append(held.sum(1), rest + 0.1) / (held.sum() + rest + 0.1))
    w["word"][:, -1] = np.log(held / held.sum(1, keepdims=True))
    return w


def _exp(logits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``e**logits`` up to a factor for each row, and the sum of each row."""
    ones = np.ones(logits.shape[1], logits.dtype)
    with np.errstate(over="ignore", invalid="ignore"):
        share = np.exp(logits)
        total = share @ ones
    if len(total) and not (total.min() > 1e-20 and total.max() < 1e20):
        share = np.exp(logits - logits.max(1, keepdims=True))
        total = share @ ones
    return share, total


def _by_class(own: np.ndarray, classes: int) -> tuple[
        list[tuple[int, int, int]], int, np.ndarray, int]:
    """How rows, sorted by class, are multiplied: the first classes one by one, each
    with its rows; from some class on all have few rows and go together, with as many
    places each.  Returns those first ones, the class where the others start, the
    places of their rows, and where the last class starts, which has no words."""
    cuts = np.searchsorted(own, np.arange(classes + 1))
    many = np.flatnonzero(np.diff(cuts) > _FEW)
    k = int(many[-1]) + 1 if len(many) else 0
    end, rest = int(cuts[-1]), own[cuts[k]:cuts[-1]]
    place = np.arange(cuts[k], end) - cuts[rest] + (rest - k) * _FEW
    cuts = cuts.tolist()
    return [(c, cuts[c], cuts[c + 1]) for c in range(k) if cuts[c + 1] > cuts[c]], k, place, end


def _placed(rows: np.ndarray, place: np.ndarray, classes: int) -> np.ndarray:
    out = np.zeros((classes * _FEW, rows.shape[1]), rows.dtype)
    out[place] = rows
    return out.reshape(classes, _FEW, -1)


def _states(after: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Some rows of all states, with a last column of ones."""
    out = np.ones((len(rows), HIDDEN + 1), after.dtype)
    out[:, :-1] = after.reshape(-1, HIDDEN)[rows]
    return out


def _within(w: Weights, hidden: np.ndarray, first: list[tuple[int, int, int]], k: int,
            place: np.ndarray, end: int) -> np.ndarray:
    """What the network gives every word of each row's own class."""
    words, inside = w["word"], np.empty((end, CLASS_WORDS), hidden.dtype)
    for c, a, b in first:
        np.dot(hidden[a:b], words[c], out=inside[a:b])
    if len(place):
        few = _placed(hidden[end - len(place):end], place, len(words) - k)
        inside[end - len(place):] = (few @ words[k:]).reshape(-1, CLASS_WORDS)[place]
    return inside


def _log_probability(w: Weights, after: np.ndarray, rows: np.ndarray,
                     target: np.ndarray) -> np.ndarray:
    """Natural log probability of each target (a word number, or the number after
    the last for the last class) after the state in its row; targets are sorted."""
    own, place = target // CLASS_WORDS, target % CLASS_WORDS
    first, k, few, end = _by_class(own, len(w["word"]))
    hidden, at = _states(after, rows), np.arange(len(own))
    share, total = _exp(hidden @ w["class"])
    found = np.log(share[at, own] / total)
    share, total = _exp(_within(w, hidden, first, k, few, end))
    found[:end] += np.log(share[at[:end], place[:end]] / total)
    return found


def _gates(x: np.ndarray) -> np.ndarray:
    """Weights of both gates and of the content, one after another; those of the gates
    negated, so that a gate is 1 / (1 + e**x)."""
    x = x.reshape(-1, 3, HIDDEN).transpose(1, 0, 2).copy()
    np.negative(x[:2], out=x[:2])
    return x


def _read(w: Weights, projected: np.ndarray, starts: np.ndarray,
          h: np.ndarray) -> tuple[np.ndarray, ...]:
    """Go over one window (rows are steps, columns lanes) from the states ``h``.
    ``projected`` is what the words add to both gates and to the content; the gates
    take its place.  Where a text starts, the state does too.  Returns for every step
    the state after it, the new content and its recurrent part."""
    steps, lanes = starts.shape
    state, fresh = _gates(w["state"]), starts.any(1).tolist()
    after, new, inner = (np.empty((steps, lanes, HIDDEN), h.dtype) for _ in range(3))
    part = np.empty((3, lanes, HIDDEN), h.dtype)
    for t in range(steps):
        if fresh[t]:
            h = h * ~starts[t][:, None]
        np.matmul(h, state, out=part)
        gate, content = np.add(projected[:2, t], part[:2], out=part[:2]), new[t]
        np.exp(gate, out=gate)
        gate += 1
        keep, reset = np.reciprocal(gate, out=projected[:2, t])
        inner[t] = part[2]
        np.multiply(part[2], reset, out=content)
        content += projected[2, t]
        np.tanh(content, out=content)
        h = np.subtract(h, content, out=after[t])
        h *= keep
        h += content
    return after, new, inner


def gradients(w: Weights, seen: np.ndarray, target: np.ndarray, h: np.ndarray,
              g: Weights | None = None) -> tuple[Weights, np.ndarray, float]:
    """Gradients of the mean loss over one window (rows are steps, columns
    lanes; a target of -1 doesn't count), the last state, and the loss.  Where a
    text starts, the state does too, and no gradient goes back beyond it.
    ``g`` is a place for the gradients; those without use stay as they are."""
    steps, lanes = seen.shape
    flat, wanted = seen.reshape(-1), target.reshape(-1)
    starts = seen == len(w["words"]) - 1
    vectors = w["words"][flat]
    projected = vectors @ _gates(w["in"])
    projected += _gates(w["in_bias"])
    gates = projected.reshape(3, steps, lanes, HIDDEN)
    after, new, inner = _read(w, gates, starts, h)
    before = np.concatenate([h[None], after[:-1]])
    before[starts] = 0
    if g is None:
        g = {k: np.zeros_like(v) for k, v in w.items()}

    rows = np.argsort(wanted, kind="stable")
    rows = rows[np.searchsorted(wanted[rows], 0):]
    own, place = wanted[rows] // CLASS_WORDS, wanted[rows] % CLASS_WORDS
    first, k, few, end = _by_class(own, len(w["word"]))
    hidden, at, n = _states(after, rows), np.arange(len(rows)), max(len(rows), 1)
    loss, slopes = 0.0, []
    for logits, column in ((hidden @ w["class"], own),
                           (_within(w, hidden, first, k, few, end), place[:end])):
        share, total = _exp(logits)
        share *= (1 / (n * total))[:, None]
        hit = share[at[:len(share)], column]
        loss -= float(np.log(np.maximum(hit * n, 1e-30)).sum())
        share[at[:len(share)], column] = hit - 1 / n
        slopes.append(share)
    outer, inside = slopes
    np.dot(hidden.T, outer, out=g["class"])
    back, own_back = outer @ w["class"][:-1].T, np.empty((end, HIDDEN), hidden.dtype)
    words = w["word"][:, :-1].transpose(0, 2, 1)
    for c, a, b in first:
        np.dot(inside[a:b], words[c], out=own_back[a:b])
        np.dot(hidden[a:b].T, inside[a:b], out=g["word"][c])
    if len(few):
        a, classes = end - len(few), len(words) - k
        part = _placed(inside[a:], few, classes)
        own_back[a:] = (part @ words[k:]).reshape(-1, HIDDEN)[few]
        np.matmul(_placed(hidden[a:end], few, classes).transpose(0, 2, 1), part, out=g["word"][k:])
    back[:end] += own_back
    slope = np.zeros((steps * lanes, HIDDEN), hidden.dtype)
    slope[rows] = back
    slope = slope.reshape(steps, lanes, HIDDEN)

    # What a slope of the state after a step is multiplied with to give those of
    # the two gates and of the content.
    keep, reset, _ = gates
    into = np.empty_like(gates)
    by_keep, by_reset, by_content = into
    np.subtract(1, keep, out=by_content)
    np.multiply(by_content, keep, out=by_keep)
    by_keep *= before - new
    new *= new
    by_content *= np.subtract(1, new, out=new)
    recurrent = into.copy()
    recurrent[2] *= reset
    np.multiply(recurrent[2], inner, out=by_reset)
    by_reset *= 1 - reset
    recurrent[1] = by_reset
    heads = lambda x: np.ascontiguousarray(x.reshape(-1, 3, HIDDEN).transpose(1, 2, 0))
    state, fresh = heads(w["state"]), starts.any(1).tolist()
    later = np.zeros((lanes, HIDDEN), hidden.dtype)
    for t in reversed(range(steps)):
        d, part = slope[t], recurrent[:, t]
        d += later
        part *= d
        later = d * keep[t]
        for x in part @ state:
            later += x
        if fresh[t]:
            later[starts[t]] = 0
    into *= slope
    into, recurrent = (x.reshape(3, -1, HIDDEN) for x in (into, recurrent))
    for name, x, y in (("state", before.reshape(-1, HIDDEN), recurrent), ("in", vectors, into),
                       ("in_bias", np.ones((len(flat), 1), into.dtype), into)):
        g[name].reshape(-1, 3, HIDDEN)[:] = (x.T @ y).transpose(1, 0, 2)
    # Words that occur more than once are added up first.
    order = np.argsort(flat, kind="stable")
    met = flat[order]
    cuts = np.flatnonzero(np.append(True, met[1:] != met[:-1]))
    g["words"][met[cuts]] = np.add.reduceat((into @ heads(w["in"])).sum(0)[order], cuts)
    return g, after[-1], loss / n


def _lanes(texts: list[np.ndarray], lanes: int) -> list[list[int]]:
    """Which texts lie one after another in each of some lanes of about equal
    length, the longest lane first."""
    fill = [(0, i) for i in range(min(lanes, len(texts)))]
    held: list[list[int]] = [[] for _ in fill]
    for i in sorted(range(len(texts)), key=lambda i: -len(texts[i])):
        size, lane = heapq.heappop(fill)
        held[lane].append(i)
        heapq.heappush(fill, (size + len(texts[i]), lane))
    return sorted(held, key=lambda own: -sum(len(texts[i]) for i in own))


def fit(w: Weights, texts: list[np.ndarray], passes: int = 1, batch: int = 64,
        rate: float = 0.01) -> Weights:
    """Go over every word of ``texts`` (word numbers, none empty) by truncated
    backpropagation: texts lie one after another in ``batch`` lanes, and windows
    follow each other with their state to the end of each text."""
    flat = np.concatenate([x.reshape(-1) for x in w.values()])
    cuts = np.cumsum([x.size for x in w.values()])[:-1]
    slope, mean, square = (np.zeros_like(flat) for _ in range(3))
    w, g = ({k: x.reshape(v.shape) for (k, v), x in zip(w.items(), np.split(y, cuts))}
            for y in (flat, slope))  # views
    blocks = [[x[a:a + _BLOCK] for x in (flat, slope, mean, square)]
              for a in range(0, len(flat), _BLOCK)]
    turn, start = 0, np.array([len(w["words"]) - 1], "int32")
    rng = np.random.default_rng(0)
    held = [rng.permutation(own) for own in _lanes(texts, batch)]
    targets = [np.concatenate([texts[i] for i in own]) for own in held]
    inputs = [np.concatenate([x for i in own for x in (start, texts[i][:-1])]) for own in held]
    size = np.array([len(x) for x in targets])
    for _ in range(passes):
        h = np.zeros((len(held), HIDDEN), "float32")
        for t in range(0, len(targets[0]) if held else 0, WINDOW):
            active = int(np.searchsorted(-size, -t))  # the longest lanes come first
            at = t % (_LAID * WINDOW)
            if not at:
                laid = np.full((2, _LAID * WINDOW, active), -1, "int32")
                laid[0] = start[0]
                for k in range(active):
                    for x, rows in zip(laid, (inputs[k], targets[k])):
                        own = rows[t:t + _LAID * WINDOW]
                        x[:len(own), k] = own
            seen, target = laid[:, at:at + WINDOW, :active]
            slope.fill(_TINY)
            _, h, _ = gradients(w, seen, target, h[:active], g)
            turn += 1
            # A step is as long as its share of words, so the ends of long texts,
            # which few lanes reach, don't outweigh all others.
            length = rate * (1 - 0.99 ** turn) ** 0.5 / (1 - 0.9 ** turn) * (
                int((target >= 0).sum()) / (WINDOW * len(held)))
            bound = min(1.0, 1.0 / (float(np.sqrt(slope @ slope)) + 1e-9))
            # Adam, on gradients of bounded length; the sums lack their constant
            # factors 0.1 and 0.01, which cancel out.
            for weights, x, first, second in blocks:
                x *= bound
                first *= 0.9
                first += x
                second *= 0.99
                x *= x
                second += x
                np.sqrt(second, out=x)
                x += 1e-5
                np.divide(first, x, out=x)
                x *= length
                weights -= x
    return w


def score(w: Weights, texts: list[np.ndarray], lanes: int = 512) -> np.ndarray:
    """The log10 probability of each whole text (not empty).

    Texts lie one after another in lanes of about equal length that advance
    together; the state is carried through a text and starts afresh with the
    next.
    """
    held = _lanes(texts, lanes)
    size = np.array([sum(len(texts[i]) for i in own) for own in held])
    tokens = np.zeros((size[0] if len(size) else 0, len(size)), "int32")
    text = np.full(tokens.shape, -1, "int32")
    seen = np.full(tokens.shape, len(w["words"]) - 1, "int32")
    for lane, own in enumerate(held):
        at = 0
        for i in own:
            n = len(texts[i])
            tokens[at:at + n, lane], text[at:at + n, lane] = texts[i], i
            seen[at + 1:at + n, lane] = texts[i][:-1]
            at += n
    table = w["words"] @ _gates(w["in"]) + _gates(w["in_bias"])
    h, out = np.zeros((len(size), HIDDEN), "float32"), np.zeros(len(texts))
    for t in range(0, len(tokens), SCORED_STEPS):
        active = int(np.searchsorted(-size, -t))  # lanes longer than t
        now = slice(t, t + SCORED_STEPS), slice(active)
        after = _read(w, table[:, seen[now]], seen[now] == len(w["words"]) - 1, h[:active])[0]
        h, own, wanted = after[-1], text[now].reshape(-1), tokens[now].reshape(-1)
        rows = np.argsort(wanted, kind="stable")
        rows = rows[own[rows] >= 0]
        out += np.bincount(own[rows], _log_probability(w, after, rows, wanted[rows]), len(texts))
    return out / np.log(10)
