"""Schemas of the warehouse tables (Spark DDL).

Table and column names follow the warehouse's Portuguese naming; ids are
``bigint``.  Besides the classic columns, silver event tables carry
``bronze_id`` (lineage to the landed row), the sentiment log carries
``origin``/``origin_id`` and facts carry a year partition column ``ano``.
"""

from __future__ import annotations

from pyspark.sql.types import StructField, StructType

REASONS = "reasons array<string>"

DDL = {
    # master data
    "loja": "loja_id bigint, loja string",
    "metodo_pagamento": "metodo_pagamento_id bigint, metodo_pagamento string",
    "produto": "produto_id bigint, produto string, regiao string, safra string",
    "utilizador": ("utilizador_id bigint, nome string, email string, data_nascimento timestamp_ntz, "
                   "genero string, regiao string"),
    # bronze
    "venda_bronze": ("_id string, ficheiro string, utilizador_id string, datahora string, loja_id string, "
                     "produto_id string, quantidade string, valor_unitario string, "
                     "metodo_pagamento_id string, comentario string, ingerido_em timestamp_ntz, "
                     "extracted boolean, extracted_on timestamp_ntz"),
    "comentario_bronze": ("_id string, ficheiro string, utilizador_id string, produto_id string, "
                          "loja_id string, datahora string, texto string, ingerido_em timestamp_ntz, "
                          "extracted boolean, extracted_on timestamp_ntz"),
    "feed_bronze": ("_id string, collection string, fonte_nome string, fonte_url string, idioma string, titulo string, "
                    "link string, sumario string, data_publicacao array<int>, datahora string, extracted boolean"),
    "bronze_flags": "_id string, extracted boolean, extracted_on timestamp_ntz",
    "bronze_lines": ("_id string, collection string, ficheiro string, ocorrencia bigint, "
                     "cells map<string,string>, ingerido_em timestamp_ntz, extracted boolean"),
    "feedback_bronze": ("post_id string, recebido_em timestamp_ntz, email string, comentarios string, "
                        "classificacao int, source string, extracted boolean, extra map<string,string>"),
    "feedback_bronze_rejeitado": "post_id string, recebido_em timestamp_ntz, corpo string",
    # silver event tables
    "venda": ("venda_id bigint, bronze_id string, utilizador_id bigint, datahora timestamp_ntz, "
              "loja_id bigint, produto_id bigint, quantidade int, valor_unitario double, "
              "metodo_pagamento_id bigint, comentario string, extracted boolean"),
    "venda_rejeitada": ("bronze_id string, utilizador_id bigint, datahora timestamp_ntz, loja_id bigint, "
                        "produto_id bigint, quantidade int, valor_unitario double, "
                        "metodo_pagamento_id bigint, comentario string, " + REASONS),
    "file_csv_comentarios": ("id bigint, bronze_id string, utilizador_id bigint, produto_id bigint, "
                             "loja_id bigint, datahora timestamp_ntz, texto string, "
                             "extracted_on timestamp_ntz, processed boolean"),
    "file_csv_comentarios_rejeitado": ("bronze_id string, utilizador_id bigint, produto_id bigint, "
                                       "loja_id bigint, datahora timestamp_ntz, texto string, " + REASONS),
    "feeds_rss": ("id bigint, bronze_id string, fonte_nome string, fonte_url string, idioma string, "
                  "titulo string, link string, sumario string, datahora timestamp_ntz, "
                  "data_publicacao timestamp_ntz, extracted_on timestamp_ntz, processed boolean"),
    "feeds_rss_rejeitado": "bronze_id string, reasons array<string>",
    "website_feedback": ("id bigint, object_id string, email string, comentarios string, "
                         "classificacao int, datahora timestamp_ntz, source string, extracted boolean"),
    "website_feedback_rejeitado": "post_id string, reasons array<string>",
    # cleaned tables
    "feeds_rss_processada": ("id bigint, r_id string, titulo string, sumario string, idioma string, "
                             "processed_on timestamp_ntz, applied_tas boolean"),
    "file_csv_comentarios_processada": ("id bigint, r_id string, texto string, idioma string, "
                                        "processed_on timestamp_ntz, applied_tas boolean"),
    "website_feedback_processada": ("id bigint, r_id string, comentarios string, idioma string, "
                                    "processed_on timestamp_ntz, applied_tas boolean"),
    "venda_processada": ("venda_processada_id bigint, r_id string, comentario string, idioma string, "
                         "processed_on timestamp_ntz, applied_tas boolean"),
    # sentiment
    "sentimento": ("sentimento_id bigint, origin string, origin_id string, utilizador_id bigint, "
                   "text string, datahora timestamp_ntz, modelo string, sentimento string, "
                   "score double, created_on timestamp_ntz"),
    "sentiment_weights": "token string, negative double, neutral double, positive double",
    # segmentation
    "feature_utilizador": ("utilizador_id bigint, idade int, n_compras bigint, quantidade_total bigint, "
                           "valor_total double, ticket_medio double, recencia_dias int, n_produtos bigint, "
                           "n_lojas bigint, n_regioes bigint, score_sentimento_medio double, "
                           "n_registos_sentimento bigint, n_comentarios bigint"),
    "utilizador_segmento": "utilizador_id bigint, cluster int, atualizado_em timestamp_ntz",
    # gold
    "dim_date": ("date_key int, dia int, dia_da_semana int, mes int, nome_do_mes string, semestre int, "
                 "half_year int, ano int, flag_feriado boolean, flag_fim_de_semana boolean, "
                 "flag_dia_de_semana boolean"),
    "dim_metodo_pagamento": "metodo_pagamento_key bigint, tipo_metodo string",
    "dim_regiao": "regiao_key bigint, nome_regiao string",
    "dim_produto": "produto_key bigint, nome string, categoria string, safra string, regiao string",
    "dim_source": "source_key bigint, nome string",
    "dim_tipo_sentimento": "tipo_sentimento_key bigint, sentimento string, classificacao string",
    "dim_utilizador": "utilizador_key bigint, nome string, regiao string, data_nascimento date, sexo string",
    "dim_segmentacao": ("utilizador_key bigint, nome string, data_nascimento date, cluster int, "
                        "atualizado_em timestamp_ntz"),
    "ft_vendas": ("bronze_id string, venda_date_key int, utilizador_key bigint, produto_key bigint, "
                  "regiao_key bigint, metodo_pagamento_key bigint, valor_venda double, "
                  "valor_desconto double, valor_iva double, ano int"),
    "ft_vendas_rejeitada": "bronze_id string, reasons array<string>",
    "ft_sentimento": ("origin string, origin_id string, sentimento_key bigint, sentimento_date_key int, "
                      "utilizador_key bigint, tipo_sentimento_key bigint, source_key bigint, "
                      "score double, ano int"),
    "ft_sentimento_rejeitada": "origin string, origin_id string, reasons array<string>",
}


#: Defaults, as SQL, of columns that files written before the table had them lack.
DEFAULTS = {
    "website_feedback": {"source": "'website feedback'", "extracted": "false"},
}


def schema_of(name: str, defaults: dict[str, str] | None = None) -> StructType | None:
    """The schema of a table; ``defaults`` adds to those in ``DEFAULTS``.

    Reading files with it gives a column that a file lacks its default, and keeps every value that a file has, also NULL.
    """
    ddl = DDL.get(name)
    if not ddl:
        return None
    known = DEFAULTS.get(name, {}) | (defaults or {})
    # Spark's file readers take the value for rows of files without the column from this field metadata.
    return StructType([StructField(f.name, f.dataType, True, {"CURRENT_DEFAULT": known[f.name], "EXISTS_DEFAULT": known[f.name]})
                       if f.name in known else f for f in StructType.fromDDL(ddl)])
