"""Text blocks of web pages labelled by hand as part of the article or not; the block classifier learns from them."""

COLUMNS = ["words", "link_density", "words_before", "link_density_before", "words_after", "link_density_after",
           "in_furniture", "in_article", "is_article_text"]

# The examples are invented.  in_furniture: inside a menu, page header or footer, sidebar, notice, advert, form or
# comment section; in_article: inside an element that marks the main text.
BLOCKS = [
    # marked articles: headings, long and very short paragraphs, lists of links to sources
    (8, 0.0, 3, 1.0, 60, 0.0, 0, 1, 1), (60, 0.02, 8, 0.0, 45, 0.0, 0, 1, 1), (45, 0.0, 60, 0.02, 2, 0.0, 0, 1, 1),
    (2, 0.0, 45, 0.0, 1, 0.0, 0, 1, 1), (1, 0.0, 2, 0.0, 5, 0.4, 0, 1, 1), (5, 0.4, 1, 0.0, 3, 1.0, 0, 1, 1),
    (3, 1.0, 5, 0.4, 70, 0.0, 0, 1, 1), (120, 0.1, 3, 0.0, 12, 0.0, 0, 1, 1), (12, 0.0, 120, 0.1, 4, 1.0, 0, 1, 1),
    (1, 0.0, 0, 0.0, 0, 0.0, 0, 1, 1), (30, 0.0, 12, 1.0, 25, 0.0, 0, 1, 1), (6, 1.0, 30, 0.0, 8, 1.0, 0, 1, 1),
    # furniture beside and inside articles, long or short, with and without links
    (1, 1.0, 0, 0.0, 1, 1.0, 1, 0, 0), (1, 1.0, 1, 1.0, 1, 1.0, 1, 0, 0), (9, 0.0, 1, 1.0, 8, 0.0, 1, 0, 0),
    (14, 0.1, 45, 0.0, 0, 0.0, 1, 0, 0), (55, 0.0, 20, 0.0, 48, 0.0, 1, 0, 0), (48, 0.0, 55, 0.0, 3, 0.0, 1, 0, 0),
    (40, 0.0, 60, 0.0, 35, 0.0, 1, 1, 0), (35, 0.0, 40, 0.0, 2, 1.0, 1, 1, 0), (2, 1.0, 60, 0.0, 2, 1.0, 1, 1, 0),
    (7, 0.0, 80, 0.0, 30, 0.0, 1, 1, 0), (90, 0.0, 30, 0.0, 25, 0.0, 1, 0, 0), (3, 0.0, 0, 0.0, 10, 0.0, 1, 0, 0),
    # pages without marks: running text is long, has few links and stands among its like
    (55, 0.0, 8, 0.0, 62, 0.03, 0, 0, 1), (62, 0.03, 55, 0.0, 40, 0.0, 0, 0, 1), (40, 0.0, 62, 0.03, 33, 0.1, 0, 0, 1),
    (33, 0.1, 40, 0.0, 5, 1.0, 0, 0, 1), (9, 0.0, 45, 0.0, 52, 0.0, 0, 0, 1), (7, 0.0, 38, 0.0, 41, 0.0, 0, 0, 1),
    (10, 0.0, 64, 0.0, 28, 0.0, 0, 0, 1), (25, 0.0, 30, 0.0, 70, 0.0, 0, 0, 1), (22, 0.05, 6, 0.0, 44, 0.0, 0, 0, 1),
    (8, 0.0, 2, 1.0, 58, 0.0, 0, 0, 1), (6, 0.0, 3, 1.0, 47, 0.05, 0, 0, 1), (18, 0.0, 26, 0.0, 19, 0.0, 0, 0, 1),
    # within wrappers that only mention furniture (has-sidebar, comments-open), unmarked or marked as main text
    (11, 0.0, 2, 1.0, 53, 0.0, 0, 0, 1), (53, 0.0, 11, 0.0, 36, 0.05, 0, 0, 1), (36, 0.05, 53, 0.0, 2, 1.0, 0, 0, 1),
    (7, 0.0, 1, 1.0, 49, 0.0, 0, 1, 1), (49, 0.0, 7, 0.0, 3, 0.0, 0, 1, 1), (3, 0.0, 49, 0.0, 4, 1.0, 0, 1, 1),
    # ... and menus, labels and link lists are short or full of links
    (1, 1.0, 0, 0.0, 2, 1.0, 0, 0, 0), (2, 1.0, 1, 1.0, 1, 1.0, 0, 0, 0), (3, 1.0, 2, 1.0, 8, 0.0, 0, 0, 0),
    (4, 0.0, 3, 1.0, 2, 1.0, 0, 0, 0), (20, 0.9, 50, 0.0, 18, 1.0, 0, 0, 0), (18, 1.0, 20, 0.9, 22, 0.8, 0, 0, 0),
    (3, 0.0, 2, 1.0, 1, 1.0, 0, 0, 0), (5, 0.5, 4, 0.0, 3, 0.0, 0, 0, 0), (6, 0.0, 5, 1.0, 0, 0.0, 0, 0, 0),
    (12, 0.7, 35, 0.0, 9, 1.0, 0, 0, 0), (2, 0.0, 1, 0.0, 3, 0.0, 0, 0, 0), (4, 1.0, 33, 0.1, 5, 1.0, 0, 0, 0),
]
