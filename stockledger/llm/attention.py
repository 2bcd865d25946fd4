"""A small causal self-attention language model over subword ids, in numpy.

The most frequent ids have a class each, all others share one.  One attention
head over a window of earlier classes predicts the next class; an id's chance
within the shared class comes from its count.

Classes are chosen in two steps: one of the most frequent ones or a group of
less frequent ones, then one within the group.  A place so weighs about a
hundred numbers instead of one for every class.
"""

from __future__ import annotations

import numpy as np

WINDOW = 32
CONTEXT = 16  # places of a window that only serve as context for the rest
CLASSES = 512
GROUP = 64  # classes of a group; those of the first are chosen at once
GROUPS = CLASSES // GROUP
WIDTH = 16
STEPS = 400  # until the rate has fallen to its end
BATCH = 64
RATE, LAST_RATE = 0.01, 0.002
OTHER, EDGE = 0, 1  # class of the infrequent ids, and of a text's beginning and end
IDS = 1 << 16
STRIP = 128  # windows at a time: their scores fit a core's cache
HIGHEST = 80.0  # scores above would overflow


def turned(x: np.ndarray) -> np.ndarray:
    """Each matrix transposed and in order: small products are then several times faster."""
    return x.transpose(0, 2, 1).copy()


def with_ones(rows: np.ndarray) -> np.ndarray:
    """Rows with a 1 after each, which meets the bias."""
    out = np.ones((len(rows), rows.shape[1] + 1), dtype=np.float32)
    out[:, :-1] = rows
    return out


def windows(lengths: np.ndarray, context: int = CONTEXT) -> tuple[np.ndarray, np.ndarray]:
    """(sequence, first place) of windows that overlap by ``context`` and cover all places of each sequence."""
    count = np.maximum(-(-(lengths - context) // (WINDOW - context)), 1)
    owner = np.repeat(np.arange(len(lengths)), count)
    turn = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    return owner, turn * (WINDOW - context)


class AttentionModel:
    def __init__(self, count: np.ndarray, seed: int = 3):
        """An untrained model for texts in which each id occurs ``count`` times."""
        frequent = np.argsort(-count, kind="stable")[:CLASSES - 2]
        frequent = frequent[count[frequent] > 0]
        self.class_of = np.zeros(IDS, dtype=np.int16)
        self.class_of[frequent] = np.arange(len(frequent)) + 2
        rest = np.where(self.class_of == OTHER, count + 0.1, 0)
        self.within = np.where(self.class_of == OTHER, np.log(np.maximum(rest, 0.1) / rest.sum()), 0).astype(np.float32)
        rng = np.random.default_rng(seed)
        shapes = {"into": (CLASSES, WIDTH), "place": (WINDOW, WIDTH), "views": (WIDTH, 3 * WIDTH), "out": (GROUPS, WIDTH + 1, GROUP), "group": (WIDTH + 1, GROUPS - 1)}
        self.weights = {k: (rng.normal(0, 0.2, s)).astype(np.float32) for k, s in shapes.items()}
        self.shown = np.tri(WINDOW, dtype=np.float32)
        self.moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.weights.items()}
        self.steps = 0

    def _stream(self, flat: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Classes of all texts with an edge before and after each, and where each begins."""
        starts = np.cumsum(lengths) - lengths
        stream = np.full(len(flat) + 2 * len(lengths) + WINDOW + 1, EDGE, dtype=np.int64)
        at = np.arange(len(flat)) + np.repeat(2 * np.arange(len(lengths)) + 1, lengths)
        stream[at] = self.class_of[flat]
        return stream, starts + 2 * np.arange(len(lengths))

    def _forward(self, given: np.ndarray) -> tuple:
        """(input, its query, key and value, attention, last hidden states) of a batch of windows."""
        w = self.weights
        x = w["into"].take(given, axis=0)
        x += w["place"]
        views = (x.reshape(-1, WIDTH) @ w["views"]).reshape(*given.shape, 3 * WIDTH)
        query, key, value = np.split(views, 3, axis=-1)
        share = query @ turned(key * np.float32(WIDTH ** -0.5))
        np.minimum(share, HIGHEST, out=share)
        np.exp(share, out=share)
        share *= self.shown
        share /= (share.reshape(-1, WINDOW) @ np.ones(WINDOW, dtype=np.float32) + np.float32(1e-30)).reshape(*given.shape, 1)
        hidden = share @ value
        hidden += x
        return x, (query, key, value), share, hidden

    def _choices(self, wanted: np.ndarray):
        """The choices that lead to the wanted classes: (places that take part, weights, option that each place takes)."""
        w = self.weights
        group, option = np.divmod(wanted, GROUP)
        yield slice(None), np.hstack([w["out"][0], w["group"]]), np.where(group > 0, GROUP - 1 + group, option)
        order = np.argsort(group.astype(np.uint8), kind="stable")
        ends = np.cumsum(np.bincount(group, minlength=GROUPS))
        for k in range(1, GROUPS):
            some = order[ends[k - 1]:ends[k]]
            yield some, w["out"][k], option[some]

    def begin(self, flat: np.ndarray, lengths: np.ndarray, seed: int = 3) -> None:
        """Take what is missing of the first steps on windows drawn from texts given as ids in one flat array."""
        self._train(flat, lengths, lambda n: np.random.default_rng(seed).integers(0, n, (max(STEPS - self.steps, 0), BATCH)))

    def go_on(self, flat: np.ndarray, lengths: np.ndarray, seed: int = 3) -> tuple[np.ndarray, np.ndarray]:
        """Learn from every place of more texts once; returns what ``score`` would, each place before it was learnt."""
        return self._train(flat, lengths,
                           lambda n: np.split(np.random.default_rng(seed).permutation(n), range(BATCH, n, BATCH)))

    def _train(self, flat: np.ndarray, lengths: np.ndarray, draw) -> tuple[np.ndarray, np.ndarray]:
        stream, begins = self._stream(flat, lengths)
        owner, first = windows(lengths + 1, 0)
        at = begins[owner] + first
        size = np.minimum(WINDOW, (lengths + 1)[owner] - first)
        w = self.weights
        found = np.zeros(len(stream), dtype=np.float32)
        for some in draw(len(at)) if len(at) else ():
            self.steps += 1
            step = self.steps
            rate = max(LAST_RATE, RATE * (1 - step / (STEPS + 1)))
            places = at[some][:, None] + np.arange(WINDOW)
            given = stream.take(places)
            real = np.flatnonzero(np.arange(WINDOW) < size[some][:, None])
            places = places.ravel()[real] + 1
            goal = stream.take(places)
            x, (query, key, value), share, hidden = self._forward(given)
            shown = with_ones(hidden.reshape(-1, WIDTH).take(real, axis=0))
            chance, back = np.ones(len(goal), dtype=np.float32), np.zeros((len(goal), WIDTH), dtype=np.float32)
            out_slopes = []
            for part, weights, option in self._choices(goal):
                seen = shown[part]
                error = seen @ weights
                np.minimum(error, HIGHEST, out=error)
                np.exp(error, out=error)
                error *= (1 / (error @ np.ones(error.shape[1], dtype=np.float32)))[:, None]
                taken = np.arange(len(error)), option
                chance[part] *= error[taken]
                error[taken] -= 1
                out_slopes.append(seen.T @ error / np.float32(len(goal)))
                back[part] += error @ weights[:WIDTH].T.copy()
            found[places] = np.log(np.maximum(chance, 1e-30))
            dh = np.zeros_like(hidden)
            dh.reshape(-1, WIDTH)[real] = back / np.float32(len(goal))
            ds = dh @ turned(value)
            ds -= ((ds * share).reshape(-1, WINDOW) @ np.ones(WINDOW, dtype=np.float32)).reshape(*given.shape, 1)
            ds *= share
            ds *= np.float32(WIDTH ** -0.5)
            views = np.concatenate([ds @ key, turned(ds) @ query, turned(share) @ dh], axis=-1).reshape(-1, 3 * WIDTH)
            dx = dh.reshape(-1, WIDTH) + views @ w["views"].T.copy()
            cell = given.reshape(-1, 1) * WIDTH + np.arange(WIDTH)
            into = np.bincount(cell.ravel(), dx.ravel(), CLASSES * WIDTH).reshape(CLASSES, WIDTH)
            slopes = {"into": into, "place": dx.reshape(-1, WINDOW * WIDTH).sum(axis=0).reshape(WINDOW, WIDTH),
                      "views": x.reshape(-1, WIDTH).T @ views,
                      "out": np.stack([out_slopes[0][:, :GROUP], *out_slopes[1:]]), "group": out_slopes[0][:, GROUP:]}
            for name, slope in slopes.items():  # Adam
                mean, square = self.moments[name]
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope * slope - square)
                w[name] -= (rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
                            ).astype(np.float32)
        return self._by_text(found, flat, lengths, begins)

    def _by_text(self, found: np.ndarray, flat: np.ndarray, lengths: np.ndarray, begins: np.ndarray):
        """(log10 probability of each id, of each text's end) from those of a stream's classes."""
        ids = np.arange(len(flat)) + np.repeat(2 * np.arange(len(lengths)) + 1, lengths)
        return (found[ids] + self.within[flat]) / np.log(10), found[begins + lengths + 1] / np.log(10)

    def score(self, flat: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(log10 probability of each id, of each text's end) given all that its window shows before it."""
        stream, begins = self._stream(flat, lengths)
        owner, first = windows(lengths + 1)
        at = begins[owner] + first
        found = np.zeros(len(stream), dtype=np.float32)
        # A later window scores only what the one before it didn't.
        fresh = np.where(first > 0, CONTEXT, 0)
        size = np.minimum(WINDOW, (lengths + 1)[owner] - first)
        steps = np.arange(WINDOW)
        for part in range(0, len(at), STRIP):
            places = at[part:part + STRIP, None] + steps
            scored = np.flatnonzero((steps >= fresh[part:part + STRIP, None]) & (steps < size[part:part + STRIP, None]))
            states = with_ones(self._forward(stream.take(places))[-1].reshape(-1, WIDTH).take(scored, axis=0))
            places = places.ravel()[scored] + 1
            for some, weights, option in self._choices(stream.take(places)):
                scores = states[some] @ weights
                np.minimum(scores, HIGHEST, out=scores)
                taken = scores[np.arange(len(scores)), option]
                np.exp(scores, out=scores)
                found[places[some]] += taken - np.log(scores @ np.ones(scores.shape[1], dtype=np.float32))
        return self._by_text(found, flat, lengths, begins)
