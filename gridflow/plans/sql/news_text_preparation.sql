SELECT seq, text, category, severity, district FROM items
