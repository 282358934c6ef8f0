SELECT field, category, records, category_index FROM known_categories
