"""Writes small .xlsx files for decoder tests: shared strings, numbers, dates, booleans."""

from __future__ import annotations

import io
import zipfile
from xml.sax.saxutils import escape

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"


def xlsx(rows_xml: str, shared: list[str] = (), date1904: bool = False, sheet_target="worksheets/s9.xml",
         extra_sheet_first: bool = False) -> bytes:
    """A workbook whose first sheet holds ``rows_xml`` (the <row> elements).

    Style 1 is a built-in date format, style 2 a custom 'dd/mm/yyyy' format,
    style 3 a plain number format. The first sheet's file name is not sheet1.
    """
    sst = "".join(f"<si><t>{escape(s)}</t></si>" for s in shared)
    styles = (f'<styleSheet xmlns="{MAIN}"><numFmts count="1"><numFmt numFmtId="164" formatCode="dd/mm/yyyy"/>'
              '</numFmts><cellXfs count="4"><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/>'
              '<xf numFmtId="2"/></cellXfs></styleSheet>')
    sheets = '<sheet name="Stock" sheetId="1" r:id="rId7"/>'
    rels = f'<Relationship Id="rId7" Type="{REL}/worksheet" Target="{sheet_target}"/>'
    if extra_sheet_first:
        sheets += '<sheet name="Other" sheetId="2" r:id="rId8"/>'
        rels += f'<Relationship Id="rId8" Type="{REL}/worksheet" Target="worksheets/sheet1.xml"/>'
    pr = '<workbookPr date1904="1"/>' if date1904 else ""
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        z.writestr("[Content_Types].xml", "<Types/>")
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{REL}">{pr}<sheets>{sheets}</sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{PKG}">{rels}</Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">{sst}</sst>')
        z.writestr("xl/styles.xml", styles)
        z.writestr(f"xl/{sheet_target}", f'<worksheet xmlns="{MAIN}"><sheetData>{rows_xml}</sheetData></worksheet>')
        if extra_sheet_first:
            z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{MAIN}"><sheetData/></worksheet>')
    return out.getvalue()
