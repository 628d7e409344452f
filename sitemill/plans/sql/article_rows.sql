-- The articles section's query.
SELECT id, cdate FROM articles WHERE s_hidden = 0 AND s_draft = 0
