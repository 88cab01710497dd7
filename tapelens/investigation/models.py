"""Language models that the jobs can call.

A model is any picklable callable that has a ``name`` and maps a ``ModelRequest`` to a
``ModelReply`` or raises. It is called concurrently, so it must be thread-safe.
"""

import json
import re
import urllib.request
from dataclasses import dataclass
from typing import NamedTuple, Protocol


class ModelRequest(NamedTuple):
    """The input to one model call. ``kind`` is ``decision``, ``synthesis`` or ``question``."""

    kind: str
    system: str
    prompt: str
    temperature: float
    max_tokens: int


class ModelReply(NamedTuple):
    text: str
    input_tokens: int = 0
    output_tokens: int = 0


class LanguageModel(Protocol):
    name: str

    def __call__(self, request: ModelRequest) -> ModelReply: ...


@dataclass(frozen=True)
class ChatEndpoint:
    """A client for an Ollama-style ``/api/chat`` URL, which must be reachable from executors."""

    url: str
    name: str
    timeout_seconds: float = 60

    def __call__(self, request: ModelRequest) -> ModelReply:
        messages = (("system", request.system), ("user", request.prompt))
        payload = {
            "model": self.name,
            "messages": [{"role": role, "content": text} for role, text in messages],
            "options": {
                "temperature": request.temperature,
                "num_predict": request.max_tokens,
            },
            "stream": False,
        }
        http_request = urllib.request.Request(
            self.url, json.dumps(payload).encode(), {"Content-Type": "application/json"}
        )
        with urllib.request.urlopen(
            http_request, timeout=self.timeout_seconds
        ) as response:
            result = json.load(response)
        token_counts = result.get("prompt_eval_count", 0), result.get("eval_count", 0)
        return ModelReply(result["message"]["content"], *token_counts)


@dataclass(frozen=True)
class RuleBasedModel:
    """An offline stub model that applies fixed rules and counts words as tokens.

    It lets the pipeline run end to end when no model is reachable. It does not interpret language:
    it selects tools in order until the severity is known, and answers questions by quoting reports.
    """

    name: str = "rules"

    def __call__(self, request: ModelRequest) -> ModelReply:
        handlers = {
            "decision": self._decide,
            "synthesis": self._conclude,
            "question": self._quote,
        }
        text = handlers[request.kind](request.prompt)
        return ModelReply(text, len(request.prompt.split()), len(text.split()))

    @staticmethod
    def _severity(prompt: str) -> str:
        if "FOUND:" in prompt or "SECTOR-WIDE:" in prompt:
            return "HIGH"
        return "MEDIUM" if "ISOLATED:" in prompt else "LOW"

    def _decide(self, prompt: str) -> str:
        available_tools = re.findall(r"\bget_[a-z_]+", prompt)
        may_conclude = re.search(r"^\d\. CONCLUDE$", prompt, re.MULTILINE)
        if not available_tools or (may_conclude and self._severity(prompt) == "HIGH"):
            return "CONCLUDE"
        return available_tools[0]

    def _conclude(self, prompt: str) -> str:
        severity = self._severity(prompt)
        hypothesis, action = {
            "HIGH": ("Filings or the whole sector may be behind the move.", "ESCALATE"),
            "MEDIUM": ("The move is particular to this symbol.", "INVESTIGATE_FURTHER"),
            "LOW": ("Nothing in the evidence explains the move.", "MONITOR"),
        }[severity]
        findings = re.findall(
            r"^(?:Sector peers|Filings): [^;\n]*", prompt, re.MULTILINE
        )
        verdict = {
            "severity": severity,
            "hypothesis": hypothesis,
            "evidence_summary": ". ".join(findings),
            "conclusion": f"Rated {severity} by rule.",
            "confidence": "LOW",
            "recommended_action": action,
        }
        return json.dumps(verdict)

    @staticmethod
    def _quote(prompt: str) -> str:
        """Quote the three reports with the highest word overlap with the question."""
        context, _, question = prompt.rpartition("\n\nQuestion: ")
        keywords = set(re.findall(r"\w{4,}", question.lower()))
        reports = re.findall(
            r"^\[.*\] (.*)\nType: (.*)\nHypothesis: (.*)", context, re.MULTILINE
        )
        lines = [
            f"{heading}, {kind}: {hypothesis}" for heading, kind, hypothesis in reports
        ]
        lines.sort(
            key=lambda line: -len(
                keywords.intersection(re.findall(r"\w+", line.lower()))
            )
        )
        return "\n".join(lines[:3]) or "The reports do not say."
