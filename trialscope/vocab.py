"""Business vocabulary: the lists and labels the jobs use by default.

These values are data of the business (country names as stored, product names,
event names, channel names, labels); each job takes them as parameters, with
these as defaults.
"""

from __future__ import annotations

import datetime as _dt

# Countries served, as stored in app_version / appversion.
COUNTRIES = ("colombia", "costaRica", "republicaDominicana", "mexico", "argentina", "peru")

# Countries of the event-coverage check.
COVERAGE_COUNTRIES = ("colombia", "costaRica", "republicaDominicana", "mexico")

# Two-letter code of each country.
COUNTRY_CODES = {
    "colombia": "CO", "costaRica": "CR", "republicaDominicana": "DO",
    "mexico": "MX", "argentina": "AR", "peru": "PE",
}

# Product dictionary: id -> name (id 10 is retired and has no name).
PRODUCTS = {
    1: "Facturación", 2: "Contabilidad", 3: "POS", 4: "Nómina", 5: "Tienda",
    6: "Inventario", 7: "Gastos", 8: "Bancos", 9: "Reportes", 11: "Suite",
}

# The accounting product most jobs look at.
ACCOUNTING_PRODUCT = 2

# Acquisition channels by group; anything else is 'Otros'.
PAID_CHANNELS = ("Búsqueda pagada", "Redes pagadas", "Creadores")
ORGANIC_CHANNELS = ("Búsqueda orgánica", "Tráfico directo", "Referidos", "Redes orgánicas")
SMALL_SCALE_CHANNELS = ("Correo de nutrición", "Marketing de producto", "Otros", "Eventos", "Alianzas")

# Raw employee-range text -> band.
EMPLOYEE_BANDS = {
    "1": "1",
    "2-5": "2-10", "6-10": "2-10",
    "11-20": "11-30", "21-30": "11-30",
    "31-50": "31-50",
    "Más de 50": "51+", "51-200": "51+", "200+": "51+",
}

# CRM tier -> revenue band label; other tiers are unclassified.
REVENUE_TIERS = {"Micro": "0-15M COP", "Core 2": "15M-50M COP", "Core 3": "50M+ COP"}
# The same bands, in order, for companies of other countries.
REVENUE_TIERS_ABROAD = ("Tier 1 Revenue", "Tier 2 Revenue", "Tier 3 Revenue")
UNCLASSIFIED_TIER = "Sin clasificacion"

# Sales-contact notes: patterns (case-insensitive, in order) of uncontactable and junk contacts.
UNCONTACTABLE_PATTERN = "cuelga|incorrecto|sin datos|errado|no.*comunicaci.n|incontactable"
JUNK_PATTERN = "duplicada|estudiante|competencia|lista negra|prueba"
CONTACT_KINDS = ("Llamada", "Correo", "WhatsApp")

# Old event-name prefix text and its replacement.
OLD_NAME_TEXT = "app"
NEW_NAME_TEXT = "ac"

# Event streams that feed the usage union (the mql stream is separate).
USAGE_STREAMS = ("attribution", "ac", "pql")

# Onboarding events.
WIZARD_STARTED = "ac-wizard-started"
PROFILE_COMPLETED = "ac-profile-completed"
ROLE_CHOSEN = "ac-role-chosen"
TAX_INFO_SAVED = "ac-tax-info-saved"
WIZARD_COMPLETED = "ac-wizard-completed"
SETUP_FINISHED_BACKEND = "ac-setup-finished-backend"
ONBOARDING_EVENTS = (WIZARD_STARTED, PROFILE_COMPLETED, ROLE_CHOSEN, TAX_INFO_SAVED,
                     WIZARD_COMPLETED, SETUP_FINISHED_BACKEND)

# Onboarding steps in the order in which the product shows them.
ONBOARDING_STEPS = (WIZARD_STARTED, ROLE_CHOSEN, PROFILE_COMPLETED, TAX_INFO_SAVED, WIZARD_COMPLETED)

# Onboarding milestones of the attribution tables: column -> event.
MILESTONES = {
    "wizard_started": WIZARD_STARTED, "profile_completed": PROFILE_COMPLETED,
    "role_chosen": ROLE_CHOSEN, "tax_info_saved": TAX_INFO_SAVED,
    "wizard_completed": WIZARD_COMPLETED,
}

# Onboarding milestones of the scorecard: column -> event.
SCORECARD_MILESTONES = {
    "inicio": WIZARD_STARTED, "rol": ROLE_CHOSEN, "info_usuario": PROFILE_COMPLETED,
    "info_cuenta": TAX_INFO_SAVED, "fin": WIZARD_COMPLETED,
    "primeros_pasos": SETUP_FINISHED_BACKEND,
}

# Non-usage events.
NON_USAGE_EVENTS = ("ac-page-viewed", "ac-session-started", "ac-help-opened", "ac-logout",
                    "ac-plan-page-viewed", "ac-checkout-started", "ac-app-settings-opened")

# Events left out of the typed attribution stream.
TYPED_EXCLUDED = ("ac-page-viewed", "ac-session-started", "ac-plan-page-viewed", "ac-checkout-started")

# Events left out of demo behaviour (onboarding plus navigation).
BEHAVIOUR_EXCLUDED = ONBOARDING_EVENTS + ("ac-page-viewed", "ac-session-started", "ac-logout",
                                          "ac-plan-page-viewed")

# Invoice events that qualify a company (product-qualified lead).
INVOICE_DRAFTED = "ac-sale-invoice-drafted"
INVOICE_ISSUED = "ac-sale-invoice-issued"
PQL_INVOICE_EVENTS = (INVOICE_DRAFTED, INVOICE_ISSUED)
PQL_SWITCH_DATE = _dt.date(2025, 8, 1)

# Typing rules of the typed event union.
ATTRIBUTION_ACTIVE_EVENT = INVOICE_DRAFTED
AC_ONBOARDING_EVENT = "ac-teammate-invited"

# Feature events counted between onboarding finish and demo end.
FEATURE_EVENTS = ("ac-sale-invoice-issued", "ac-purchase-bill-recorded", "ac-bank-account-linked",
                  "ac-bank-match-closed", "ac-entry-posted", "ac-report-built", "ac-report-opened",
                  "ac-cash-in-logged", "ac-cash-out-logged", "ac-expense-receipt-added")

# The plain behaviour table leaves expense receipts out.
PLAIN_FEATURE_EVENTS = tuple(name for name in FEATURE_EVENTS if name != "ac-expense-receipt-added")

# Event categories of the scorecard: category -> events.
CATEGORIES = {
    "Onboarding": ONBOARDING_EVENTS,
    "Ventas": ("ac-sale-invoice-drafted", "ac-sale-invoice-issued", "ac-product-added"),
    "Compras": ("ac-purchase-bill-recorded", "ac-expense-receipt-added"),
    "Bancos": ("ac-bank-account-linked", "ac-bank-match-closed"),
    "Contabilidad": ("ac-entry-posted", "ac-chart-imported", "ac-starting-balance-set"),
    "Reportes": ("ac-report-built", "ac-report-opened", "ac-report-exported"),
    "Caja": ("ac-cash-in-logged", "ac-cash-out-logged"),
    "Primeros Pasos": ("ac-teammate-invited", "ac-mapping-applied"),
}

# Product-qualified events of the scorecard.
PQL_EVENTS = ("ac-sale-invoice-drafted", "ac-sale-invoice-issued", "ac-purchase-bill-recorded",
              "ac-entry-posted", "ac-report-built", "ac-cash-in-logged", "ac-bank-account-linked",
              "ac-expense-receipt-added")

# Feature categories with their column suffix, in scorecard order.
FEATURE_CATEGORIES = {
    "Ventas": "ventas", "Compras": "compras", "Bancos": "bancos", "Contabilidad": "contabilidad",
    "Reportes": "reportes", "Caja": "caja", "Primeros Pasos": "primeros_pasos",
}

# Demo periods of the scorecard: column -> (first day, last day).
DEMO_PERIODS = {"d1_d2": (1, 2), "d3_d5": (3, 5), "d6_d10": (6, 10), "d11_d14": (11, 14)}

# Events tracked by the migration checks.
QA_EVENTS = ("ac-wizard-started", "ac-profile-completed", "ac-role-chosen", "ac-tax-info-saved",
             "ac-wizard-completed", "ac-setup-finished-backend", "ac-product-added",
             "ac-sale-invoice-issued", "ac-purchase-bill-recorded", "ac-report-built",
             "ac-cash-in-logged", "ac-expense-receipt-added", "ac-report-opened",
             "ac-teammate-invited")

# Words in the names of plans that cost nothing.
UNPAID_PLAN_WORDS = ("demo", "trial", "gratis", "gratuito")

# Far-future dates standing for "no end".
OPEN_END = _dt.date(9999, 12, 31)
NO_PURCHASE = _dt.date(2099, 12, 31)

# Label of the cross-sell export.
CROSS_SELL_LABEL = "manual_cross_sell_backend"
CROSS_SELL_EVENT = "EXPANSION CROSS SELLING"
