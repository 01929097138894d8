"""Deterministic offline model stubs for dry runs and tests. They perform no real sentiment analysis.

Jobs never use them as a fallback; the caller must pass one explicitly.
"""

from moodline.models.interface import (
    SCORE_TEMPLATE,
    Client,
    Model,
    Request,
    PromptTemplate,
)

# Canned responses keyed by exact post prefix. They exercise stripping, the stop sequence, signs and non-numeric text.
ANSWERS_BY_CUE = {
    "great rally": " 8.5",
    "good start": "4\nbecause",
    "awful crash": "-9.25",
    "flat day": "neutral",
}
# A text with this prefix makes the call fail.
FAILING_CUE = "not bad"


class StandInWriter(Model):
    """Stub post generator that echoes the user message, padded with whitespace."""

    def connect(self) -> Client:
        return self._write

    def _write(self, request: Request) -> list[str]:
        if request.prompt.startswith(FAILING_CUE):
            raise RuntimeError("cued failure")
        return [f" \n{request.prompt}\t "]


class StandInScorer(Model):
    """Stub scorer that returns a canned response for a known prefix, or else a score based on text length."""

    def __init__(self, template: PromptTemplate = SCORE_TEMPLATE):
        self.template = template

    def connect(self) -> Client:
        prefix, suffix = self.template
        return lambda request: [
            self.answer(
                request.prompt.removeprefix(prefix).removesuffix(suffix),
                request.attempt,
            )
        ]

    def answer(self, text: str, attempt: int) -> str:
        if text.startswith(FAILING_CUE):
            raise RuntimeError("cued failure")
        for prefix, response in ANSWERS_BY_CUE.items():
            if text.startswith(prefix):
                return response
        return str(len(text) % 21 - 10)


class FlakyScorer(StandInScorer):
    """Stub scorer that times out on the first `len(text) % 4` attempts for each text."""

    def answer(self, text: str, attempt: int) -> str:
        if attempt <= len(text) % 4:
            raise TimeoutError("cued timeout")
        return StandInScorer.answer(self, text, attempt)
