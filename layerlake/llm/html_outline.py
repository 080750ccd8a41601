"""Locate a page's article using structural hints in its markup."""

from layerlake.llm.html_blocks import ParsedPage, TagPath

_CONTAINER_TAGS = frozenset("article div form section table".split())

# Weight for paths outside the inferred article when the page does not explicitly mark its main content.
_OFF_TOPIC_WEIGHT = 0.2

# Minimum text alongside a headline to count as an article, not a byline: in characters or as a fraction of the page.
_MIN_ARTICLE_CHARS = 150
_MIN_ARTICLE_SHARE = 0.2


class Outline:
    """Per-path `weights` for a page: zero for boilerplate and reduced for text outside the article.

    `around_headline` holds the `h1` paths and their ancestors. `stories` holds the innermost of
    those ancestors that also contain the article text for the heading.
    """

    def __init__(self, page: ParsedPage):
        self._page, self._root = page, page.paths[0]
        self.around_headline = self._leading_to("h1")
        boilerplate = self._furniture()
        char_counts = self._chars(without=boilerplate)
        non_empty_paths = [path for path in page.paths if char_counts[path]]
        headlines = [path for path in non_empty_paths if path.tag == "h1"]
        self.stories = self._stories(headlines, char_counts)
        articles = {path for path in non_empty_paths if path.tag == "article"}
        explicit_content = articles & self.around_headline or {
            path for path in non_empty_paths if path.tag == "main"
        }
        content_paths = self._with_descendants(
            explicit_content or articles or self.stories or {self._root}
        )
        off_topic_weight = 0.0 if explicit_content else _OFF_TOPIC_WEIGHT
        self.weights = {
            path: 1.0 if path in content_paths else off_topic_weight
            for path in page.paths
        }
        self.weights.update(dict.fromkeys(boilerplate, 0.0))

    def _furniture(self) -> set[TagPath]:
        """Return the boilerplate paths that do not wrap the article, along with their descendants."""
        char_counts = self._chars(without=set())
        dominant_paths = {
            path
            for path in self._page.paths
            if 2 * char_counts[path] > char_counts[self._root]
        }
        flagged_paths = {path for path in self._page.paths if path.is_chrome}
        flagged_paths -= self._leading_to("main") | (
            dominant_paths & self.around_headline
        )
        boilerplate = self._with_descendants(flagged_paths)
        if all(
            block.path in boilerplate or block.link_chars for block in self._page.blocks
        ):
            # No link-free content remains, so assume a dominant container was just named after its sidebar or menu.
            return self._with_descendants(
                flagged_paths - set(filter(_is_layout_container, dominant_paths))
            )
        return boilerplate

    def _stories(
        self, headlines: list[TagPath], char_counts: dict[TagPath, int]
    ) -> set[TagPath]:
        article_roots, visited = set(), set()
        for headline in headlines:
            min_chars = char_counts[headline] + min(
                _MIN_ARTICLE_CHARS,
                _MIN_ARTICLE_SHARE * (char_counts[self._root] - char_counts[headline]),
            )
            path = headline.parent
            while char_counts[path] < min_chars and path not in visited:
                visited.add(path)
                path = path.parent
            article_roots.add(path)
        return {
            path
            for path in article_roots - visited
            if path.tag not in ("", "html", "body")
        }

    def _chars(self, without: set[TagPath]) -> dict[TagPath, int]:
        """Count non-link characters in each path's subtree, skipping blocks whose path is in `without`."""
        char_counts = dict.fromkeys(self._page.paths, 0)
        for block in self._page.blocks:
            if block.path not in without:
                char_counts[block.path] += len(block.text) - block.link_chars
        for path in reversed(self._page.paths[1:]):
            char_counts[path.parent] += char_counts[path]
        return char_counts

    def _leading_to(self, tag: str) -> set[TagPath]:
        found = set()
        for path in reversed(self._page.paths[1:]):
            if path.tag == tag or path in found:
                found.update((path, path.parent))
        return found

    def _with_descendants(self, paths: set[TagPath]) -> set[TagPath]:
        found = set(paths)
        for path in self._page.paths:
            if path.parent in found:
                found.add(path)
        return found


def _is_layout_container(path: TagPath) -> bool:
    """Return whether `path` is a container that likely wraps page content.

    It must either be marked as content itself, or have a non-boilerplate child container that is
    marked as content or has container or boilerplate siblings.
    """
    sections = [
        child
        for child in path.children.values()
        if child.is_chrome or child.tag in _CONTAINER_TAGS
    ]
    has_content = any(
        section.in_named_content or len(sections) > 1
        for section in sections
        if not section.is_chrome
    )
    return path.tag in _CONTAINER_TAGS and (path.in_named_content or has_content)
