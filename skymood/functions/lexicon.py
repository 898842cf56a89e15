"""Emoticon lexicon used to track, filter and label posts.

The collectors track exactly these terms and the emoticon labeller reads the
sentiment of a post from them. Every term is matched as a case-sensitive
substring, so ``:d`` does not match ``:D``.
"""

from __future__ import annotations

# The tracked emoji and text emoticons.
POSITIVE_TERMS: tuple[str, ...] = tuple("""
    😍 😊 😃 😂 😘 😁 😚 💕 👌 👍 😸 😹 😺 😻 😽 💓 💖 💗 💙 💚
    💛 💜 💝 💞 💟 🎉 😎 😀 😇 😗 😙 😋 💋 ♥ ❤ ☺ :) :-) =) :D
""".split())
NEGATIVE_TERMS: tuple[str, ...] = tuple("""
    😒 😭 😩 😔 😳 🙈 😓 😖 😝 😞 😠 😡 😢 😣 😥 😨 😪 😫 😰 😱
    😲 😵 😾 😿 🙀 👎 💔 😈 💩 😕 😟 😧 😦 😮 :( :-(
""".split())
ALL_TERMS: tuple[str, ...] = POSITIVE_TERMS + NEGATIVE_TERMS
