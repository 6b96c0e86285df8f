SELECT dominio FROM dictionary
