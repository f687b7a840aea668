SELECT * FROM products_banded
