-- One catalog row per book.
SELECT DISTINCT * FROM book_catalog
