"""Fixed vocabularies of the review analytics: themes, sentiment words, rules.

Everything here is plain data so that a team can swap in its own dictionary
(see ``operators.tagging.tag_with_table`` for a dictionary given as a table).
"""

from __future__ import annotations

from importlib import resources

# Default complaint-theme dictionary: theme -> keywords, in dictionary order.
# A review carries a theme when any keyword is a substring of its normalised text.
FEATURE_KEYWORDS: dict[str, list[str]] = {
    "suction/performance": [
        "suction", "performance", "cleans well", "powerful", "weak", "boost",
        "struggles", "pet hair", "carpet", "debris", "dust", "crumbs",
        "multiple passes", "picks up",
    ],
    "battery": [
        "battery", "charge", "charging", "cordless", "runtime", "boost mode",
    ],
    "noise": [
        "loud", "noisy", "quiet", "fan", "motor noise", "noise", "high-power setting",
    ],
    "durability": [
        "durable", "durability", "peeling", "broke", "broken", "leaking",
        "sturdy", "coating", "cracked", "crack", "brush roll", "hose connection",
        "failure", "reliability", "repeated use",
    ],
    "ease_of_cleaning": [
        "clean", "cleanup", "empty", "dust bin", "basket", "filter",
        "rinse", "hair gets tangled", "tangled", "remove", "removable parts",
    ],
    "price/value": [
        "price", "expensive", "cheap", "affordable", "value", "overpriced",
        "competitors", "hard to justify",
    ],
    "customer_support": [
        "support", "customer service", "warranty", "replacement", "refund",
        "respond", "clear answer", "replacement parts",
    ],
    "design/usability": [
        "heavy", "lightweight", "easy to use", "controls", "maneuver",
        "simple", "handle", "button", "attachments", "store", "steer",
        "furniture", "awkward",
    ],
    "odor/smell": [
        "smell", "odor", "plastic smell", "burning smell",
    ],
}

# Tag given to a review that matches no theme.
GENERAL_TAG = "general"

# Sentiment word lists; each distinct word found as a substring counts once.
NEGATIVE_WORDS: list[str] = [
    "bad", "terrible", "annoying", "loud", "weak", "shorter", "peeling", "leaking",
    "heavy", "expensive", "struggles", "problem", "issue", "not as easy", "too long",
]
POSITIVE_WORDS: list[str] = [
    "great", "excellent", "easy", "strong", "powerful", "crispy", "durable", "sturdy",
    "simple", "good", "fast", "evenly", "affordable",
]

# Display names of themes whose title-cased form would read badly.
THEME_DISPLAY: dict[str, str] = {
    "customer_support": "Customer Support",
    "ease_of_cleaning": "Ease of Cleaning",
    "price/value": "Price / Value",
    "suction/performance": "Suction / Performance",
    "design/usability": "Design / Usability",
    "odor/smell": "Odor / Smell",
}

# Dashboard action-card rules: (words, team, action); the first rule with a word
# that is a substring of the lower-cased theme wins, the last entry is the default.
DASHBOARD_ACTION_RULES: list[tuple[list[str], str, str]] = [
    (["durability"], "Product / Quality",
     "Investigate material quality, repeated-use failure points, warranty claims, and return reasons."),
    (["battery"], "Product / Marketing",
     "Compare advertised runtime against real usage patterns and clarify battery expectations in product messaging."),
    (["noise"], "Product / Marketing",
     "Benchmark noise levels against competitors and decide whether to adjust design priorities or product-page claims."),
    (["cleaning"], "Customer Experience / Product",
     "Improve cleaning instructions, redesign high-friction removable parts, or highlight easy-clean features more clearly."),
    (["price", "value"], "Marketing / Commercial Strategy",
     "Review price positioning, bundles, promotions, and value messaging against competitor alternatives."),
    (["support"], "Customer Experience",
     "Audit support response time, warranty clarity, replacement-part communication, and escalation paths."),
    (["suction", "performance"], "Product",
     "Validate performance claims against customer use cases and identify where expectations differ from real usage."),
    ([], "Cross-functional",
     "Investigate this issue cluster with more review data, return data, and support-ticket analysis."),
]

# Written-summary owner rules: (words, owner), first match wins, last is the default.
SUMMARY_OWNER_RULES: list[tuple[list[str], str]] = [
    (["durability"], "Product / Quality"),
    (["support"], "Customer Experience"),
    (["price", "value"], "Marketing / Commercial Strategy"),
    (["battery", "noise"], "Product / Marketing"),
    (["cleaning"], "Customer Experience / Product"),
    (["suction", "performance"], "Product"),
    ([], "Cross-functional"),
]

# Written-summary action rules: (words, sentence), first match wins, last is the default.
SUMMARY_ACTION_RULES: list[tuple[list[str], str]] = [
    (["durability"],
     "Investigate material quality, repeated-use failure points, warranty claims, and return reasons."),
    (["support"],
     "Audit support response times, warranty clarity, replacement-part communication, and escalation paths."),
    (["price", "value"],
     "Review price positioning, bundles, promotions, and value messaging against competitors."),
    (["battery"],
     "Compare advertised runtime against real usage patterns and clarify battery expectations."),
    (["noise"],
     "Benchmark noise against competitors and review whether design or product-page claims need adjustment."),
    (["cleaning"],
     "Improve cleaning instructions, redesign high-friction removable parts, or highlight easy-clean features."),
    (["suction", "performance"],
     "Validate performance claims against customer use cases and identify expectation gaps."),
    ([],
     "Investigate this issue cluster with more review data, return data, and support-ticket analysis."),
]

# Question category detection: (category, words) in rule order; a word that is a
# substring of the normalised question selects the category.
QUESTION_CATEGORY_RULES: list[tuple[str, list[str]]] = [
    ("Vacuum", ["vacuum", "cleaner"]),
    ("Air Fryer", ["air fryer"]),
    ("Blender", ["blender"]),
    ("Coffee Maker", ["coffee", "espresso", "keurig"]),
]

# Review text patterns that put a review in a detected category's candidates
# (unanchored regular expressions over lower(product_name + ' ' + review_text)).
CATEGORY_TEXT_PATTERNS: dict[str, str] = {
    "Vacuum": "vacuum|cleaner|suction|cordless",
    "Air Fryer": "air fryer|fryer|basket|crispy",
    "Blender": "blender|blend|smoothie|ice",
    "Coffee Maker": "coffee|espresso|brew|keurig",
}

# Substrings that mark a question as asking about complaints.
COMPLAINT_TERMS: list[str] = [
    "complaint", "complaints", "problem", "problems", "issue", "issues",
    "bad", "negative", "concern", "concerns", "risk", "risks", "fix",
    "prioritize", "pain point", "pain points",
]

# Substrings that mark a question as asking which products are affected.
PRODUCT_QUESTION_TERMS: list[str] = [
    "which products", "what products", "products have",
    "which product", "what product", "product has",
]

# Phrases of reviews that explicitly report no complaint.
NO_COMPLAINT_PHRASES: list[str] = [
    "no complaints", "zero complaints", "no complaint",
    "no issues", "no issue", "no concerns", "zero concerns",
]

# Category inference for third-party dumps: (category, words) in rule order over
# lower(product + ' ' + category); the fallback class follows.
DUMP_CATEGORY_RULES: list[tuple[str, list[str]]] = [
    ("Tablet / E-reader", ["kindle", "fire tablet", "tablet"]),
    ("Streaming Device", ["fire tv", "tv stick"]),
    ("Smart Speaker", ["echo", "alexa"]),
    ("Vacuum", ["vacuum"]),
    ("Blender", ["blender"]),
    ("Coffee Maker", ["coffee"]),
]
DUMP_DEFAULT_CATEGORY = "Consumer Product"

# Candidate header names of a third-party dump, first present name wins.
DUMP_COLUMN_CANDIDATES: dict[str, list[str]] = {
    "product": ["name", "product_name", "ProductName", "product"],
    "brand": ["brand", "manufacturer", "manufacturer.name"],
    "category": ["primaryCategories", "categories", "category"],
    "rating": ["reviews.rating", "rating", "Score"],
    "title": ["reviews.title", "review_title", "Summary", "title"],
    "text": ["reviews.text", "review_text", "Text", "text"],
    "date": ["reviews.date", "review_date", "date", "Time"],
    "id": ["id", "reviews.id", "review_id"],
}

NEGATIVE_OR_MIXED = ["negative", "mixed"]


def english_stop_words() -> list[str]:
    """The default English stop-word list used by retrieval (318 words)."""
    text = resources.files(__package__).joinpath("stop_words_en.txt").read_text("utf-8")
    return [w.strip() for w in text.split() if w.strip()]
